"""Address labels: which labels name an exchange, the exchange address set,
label conflicts and the latest label per address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import EXCHANGE_TERMS, exchange_term, normalize_address


def exchange_labels(labels: DataFrame, terms=EXCHANGE_TERMS) -> DataFrame:
    """Label rows whose lower-cased name contains an exchange term, with the
    first such term.  Repeated rows stay repeated; NULL names never match."""
    return (
        labels.select("address", "name", exchange_term("name", terms).alias("matched_term"))
        .where(F.col("matched_term").isNotNull())
    )


def exchange_address_set(labels: DataFrame, terms=EXCHANGE_TERMS) -> DataFrame:
    """Distinct lower-cased addresses of exchange labels; NULL addresses dropped,
    nothing trimmed.  One row per address."""
    return (
        exchange_labels(labels, terms)
        .select(normalize_address("address").alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
    )


def address_exchange(labels: DataFrame, terms=EXCHANGE_TERMS) -> DataFrame:
    """Each exchange address with its brand: the first term, in list order,
    found in the name of any of its matching labels."""
    order = F.create_map(*[x for i, t in enumerate(terms) for x in (F.lit(t), F.lit(i))])
    return (
        exchange_labels(labels, terms)
        .select(normalize_address("address").alias("address"), "matched_term")
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.min(F.struct(order[F.col("matched_term")].alias("o"), F.col("matched_term").alias("t"))).alias("m"))
        .select("address", F.col("m.t").alias("exchange"))
    )


def label_conflicts(labels: DataFrame, terms=EXCHANGE_TERMS) -> DataFrame:
    """Addresses whose labels disagree on the exchange, 'none' counting as an outcome."""
    return (
        labels.where(F.col("address").isNotNull())
        .select(normalize_address("address").alias("address"), exchange_term("name", terms).alias("term"))
        .groupBy("address")
        .agg(
            F.array_sort(F.collect_set("term")).alias("terms"),
            F.max(F.col("term").isNull()).alias("has_non_exchange"),
            F.count(F.lit(1)).alias("n_labels"),
        )
        .where(F.size("terms") + F.col("has_non_exchange").cast("int") >= 2)
        .select("address", "terms", "has_non_exchange", "n_labels")
    )


def latest_label(labels: DataFrame) -> DataFrame:
    """Current label per address: greatest label_time (updated_at, else
    created_at); ties to the smallest name (NULL last), category, source, chain."""
    lt = F.coalesce("updated_at", "created_at")
    w = Window.partitionBy("address").orderBy(
        F.col("label_time").desc(), F.col("name").asc_nulls_last(),
        F.col("category").asc_nulls_last(), F.col("source").asc_nulls_last(), F.col("chain").asc_nulls_last(),
    )
    return (
        labels.where(F.col("address").isNotNull())
        .select(normalize_address("address").alias("address"), "name", "category", "source", "chain",
                lt.alias("label_time"))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )
