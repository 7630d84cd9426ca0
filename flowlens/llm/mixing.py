"""Mix sources to target weights by weighted fair queueing.

Each source gets a target number of words.  Its documents, shuffled by a seeded
hash, queue up for service; a source with target t is served at rate t, so the
document that ends at word c of its source has the virtual finish time c / t.
All sources' documents are then put into one order by virtual time, and the
order is cut where the total budget is reached: every source is then close to
its target, because all of them reach it at virtual time 1.

A source may be read up to ``repeats`` times; the second reading follows the
first.  Documents are taken whole.  Their place in the order is the virtual
time at which half of the document has been served (the finish time less half
of its own service), so that the cut misses a target by half a document at
most, not by a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table, word_count
from flowlens.llm.ordering import running_total
from flowlens.session import checkpoint_root


def source_targets(sizes: DataFrame, weights: list[int], budget_share: float, repeats: int) -> DataFrame:
    """sizes(source, source_size) -> with ``target``, the words each source should give.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``budget_share`` of all words.  A target stops at ``repeats`` times the
    source's size; what is above is shared again by weight.  The level L at
    which min(limit, L * weight) adds up to the budget is the largest of the
    levels found by taking the k sources that fill up first as full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limited = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("limit", F.col("source_size").cast("double") * repeats)
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * budget_share
    levels = limited.withColumn("level", (budget - full) / open_weight)
    return (levels.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[int] | None = None, budget_share: float = 1.5, repeats: int = 2,
                seed: int = 29) -> DataFrame:
    """docs(doc_id, text, source) -> one row per document with ``copies``, how often the mix takes it.

    Sizes are counted in words; a NULL or empty text has none and is never
    taken.  NULL sources form a source of their own.  The result depends on the
    rows and the seed only, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("shuffle")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights or [5, 2, 1], budget_share, repeats).withColumnRenamed("source", "of_source")
    queued = running_total(rows, ["shuffle", "doc_id", "size"], "size", "ends_at", by=["source"])
    half_served = F.col("ends_at") - F.col("size") / 2
    served = (queued.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
              .withColumn("times", F.transform(
                  F.sequence(F.lit(0), F.lit(repeats - 1)),
                  lambda again: F.try_divide(half_served + again * F.col("source_size"), F.col("target"))))
              .checkpoint())
    entries = served.where(F.col("size") > 0).select("doc_id", "source", "size", F.explode("times").alias("time"))
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0)) * budget_share).first()[0]
    ordered = running_total(entries, ["time", "source", "doc_id"], "size", "taken_before")
    cut = ordered.where(F.col("taken_before") <= budget).agg(F.max("time")).first()[0]
    copies = F.size(F.filter("times", lambda t: t <= F.lit(cut).cast("double")))
    return served.select("doc_id", "size", "source_size", "target", "source",
                         F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
