"""The corpus pipeline: from raw documents to training batches in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return documents (doc_id, text, lang, source, n_chars); ``run`` writes each
result as Parquet to the shared checkpoint folder and reads it back for the
next, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import mixing, packing, quality_rules, repeated_text, simhash
from flowlens.llm.corpus import read_table
from flowlens.llm.ordering import running_total
from flowlens.session import checkpoint_root, new_run_id

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """docs with ``key``: the doc_id, or for a row without one a number of its own that no document or label has."""
    named, unnamed = (docs.where(F.col("doc_id").isNotNull()).withColumn("key", F.col("doc_id")), docs.where(F.col("doc_id").isNull()))
    if unnamed.isEmpty():
        return named
    checkpoint_root(docs.sparkSession)
    rows = unnamed.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    numbers = running_total(rows.select("_row", F.lit(1).cast("long").alias("one")), ["_row"], "one", "number")
    ids = docs.select("doc_id") if labels is None else docs.select("doc_id").union(labels.select("doc_id"))
    low, high = ids.agg(F.coalesce(F.min("doc_id"), F.lit(0)), F.coalesce(F.max("doc_id"), F.lit(0))).first()
    count = rows.count()
    before = high if high + count < 1 << 63 else low - count - 1
    numbers = numbers.select(F.col("_row").alias("_of"), (F.lit(before).cast("long") + F.col("number")).alias("key"))
    return named.union(rows.join(numbers, F.col("_row") == F.col("_of")).select(*docs.columns, "key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("doc_id", F.col("key")).drop("key")


def _one_row_each(keyed: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents in ``decisions``(doc_id, rows, ...), with its other columns: one row for each, though it may have several ``rows``."""
    decisions = decisions.withColumnRenamed("doc_id", "_doc").checkpoint()
    found = keyed.join(decisions, F.col("key") == F.col("_doc"))
    if decisions.where("rows > 1").isEmpty():
        return found
    return found.where("rows = 1").union(found.where("rows > 1").dropDuplicates(["key"]))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    labels = read_table(spark, data_dir, "labels")
    keyed = _keyed(docs, labels)
    good = quality_rules.judge_documents(_by_key(keyed), labels).where("kept").select(F.col("doc_id").alias("_doc"))
    return keyed.join(good, F.col("key") == F.col("_doc"), "left_semi").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the document with the smallest id, or one without an id if none has any."""
    keyed = _keyed(docs)
    grouped = simhash.near_duplicates(_by_key(keyed))
    firsts = grouped.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    return _one_row_each(keyed, firsts).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; a character that is cut in two goes as a whole.

    Documents of which nothing but white space is left are dropped.
    """
    cleaned = repeated_text.remove_repeats(docs.select(*COLUMNS))
    text = F.when(F.col("n_spans") == 0, F.col("text")).otherwise(whole_characters(F.col("kept")))
    return (cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .where(F.col("text").rlike("[^ \\t-\\r]")).select(*COLUMNS))


def whole_characters(data: Column) -> Column:
    """Bytes as text, without the bytes of characters that a cut went through."""
    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        return values.map(lambda value: value.decode("utf-8", "ignore"))

    return decoded(data)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often as the mix takes it."""
    keyed = _keyed(docs)
    mixed = (mixing.mix_sources(_by_key(keyed)).groupBy("doc_id")
             .agg(F.sum("copies").cast("int").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0"))
    return _one_row_each(keyed, mixed).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into batches of similar length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, root = read_table(spark, data_dir, "documents"), f"{checkpoint_root(spark)}/pipeline-{new_run_id()}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
