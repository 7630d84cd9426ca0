"""Proportional shards: every shard holds the sources in the corpus's own mixture.

Rows are shuffled by a seeded hash and ranked within their source.  Row r of a
source with n rows gets the fractional rank (r - 1/2) / n, and the rows of all
sources are put into one order by it.  Any stretch of that order holds each
source in proportion, so cutting it into stretches of equal length gives shards
that match the mixture, with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.llm.ordering import running_total
from flowlens.session import checkpoint_root


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """docs(doc_id, text, source) -> one row per document with its shard and its slot in it.

    ``size`` is the text's UTF-8 length plus one, ``text_crc32`` its checksum
    (0 for a NULL or empty text), ``slot`` runs from 0 without gaps.  NULL
    sources form a source of their own.  Rows that are equal in every column
    used are interchangeable; each gets a slot.  With fewer rows than shards
    some shards stay empty.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffle"), F.lit(1).cast("long").alias("one"),
    ).checkpoint()
    ranked = running_total(rows, ["shuffle", "doc_id", "text_crc32"], "one", "rank", by=["source"])
    sources = rows.groupBy(F.col("source").alias("of_source")).agg(F.count(F.lit(1)).alias("n"))
    mixed = (ranked.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("fraction", (2 * F.col("rank") - 1) / (2 * F.col("n")))
             .select("doc_id", "source", "size", "text_crc32", "shuffle", "fraction", "one").checkpoint())
    placed = running_total(mixed, ["fraction", "source", "shuffle", "doc_id", "text_crc32"], "one", "position")
    count = rows.count()
    at = F.col("position") - 1
    return (placed.withColumn("shard", F.expr(f"(position - 1) * {shards} div {max(count, 1)}").cast("int"))
            .withColumn("slot", at - F.expr(f"(shard * {count}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", "source"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row count and equal source mixture."""
    out = assign_shards(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "source")
