"""Pack documents into batches with little padding, by optimal length buckets.

Documents of similar length share a bucket and are padded to the bucket's
length.  A global histogram of lengths is small however large the corpus is;
dynamic programming over it finds the bucket boundaries with the least padding
in total.  Inside a bucket, shuffled documents fill batches up to a budget of
padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table, word_count
from flowlens.llm.ordering import running_total
from flowlens.session import checkpoint_root

# Lengths that agree in their leading STEP_BITS + 1 binary digits share a bin of
# the histogram, so it has at most 2^STEP_BITS bins per doubling of the length.
STEP_BITS = 7


def length_bin(length: Column) -> Column:
    """The smallest length of the bin that holds ``length``: itself up to 255, then in steps under 1 %."""
    digits = F.length(F.bin(length))
    drop = F.greatest(digits - (STEP_BITS + 1), F.lit(0)).cast("int")
    return F.call_function("shiftleft", F.call_function("shiftright", length, drop), drop)


def bucket_lengths(histogram: list[tuple[int, int, int]], buckets: int) -> list[int]:
    """The padded lengths of at most ``buckets`` buckets with the least padding in total.

    ``histogram`` holds (longest length, rows, tokens) of each bin, by length.
    best[j] is the least padded size of the first j bins; one more bucket that
    holds bins i..j-1 pads all its rows to the longest length in bin j-1.
    """
    if not histogram:
        return []
    longest = np.array([h[0] for h in histogram], dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum([h[1] for h in histogram], dtype=np.float64)])
    m = len(histogram)
    best = np.full(m + 1, np.inf)
    best[0] = 0.0
    starts = []
    for _ in range(min(buckets, m)):
        following, start = np.full(m + 1, np.inf), np.zeros(m + 1, dtype=np.int64)
        following[0] = 0.0
        for j in range(1, m + 1):
            sizes = best[:j] + (rows[j] - rows[:j]) * longest[j - 1]
            start[j] = int(np.argmin(sizes))
            following[j] = sizes[start[j]]
        best = following
        starts.append(start)
    cuts, j = [], m
    for start in reversed(starts):
        if j == 0:
            break
        cuts.append(int(longest[j - 1]))
        j = int(start[j])
    return cuts[::-1]


def pack_documents(docs: DataFrame, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 41) -> DataFrame:
    """docs(doc_id, text) -> one row per document with its bucket, batch and place in the batch.

    A batch holds documents of one bucket, as many as fit ``batch_tokens`` when
    all are padded to ``bucket_length``; a longer document is a batch of its
    own.  Tokens are words; NULL and empty texts have none and go to the
    shortest bucket.  Repeated rows each get a place.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", word_count(F.col("text")).alias("n_tokens"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("shuffle")).checkpoint()
    bins = (rows.groupBy(length_bin(F.col("n_tokens")).alias("bin"))
            .agg(F.max("n_tokens"), F.count(F.lit(1)), F.sum("n_tokens")).orderBy("bin"))
    lengths = bucket_lengths([tuple(b)[1:] for b in bins.collect()], buckets)
    ends = F.array(*[F.lit(n).cast("long") for n in lengths]) if lengths else F.array().cast("array<long>")
    sized = rows.withColumn("bucket", F.size(F.filter(ends, lambda end: end < F.col("n_tokens")))) \
        .withColumn("bucket_length", F.get(ends, F.col("bucket"))).withColumn("one", F.lit(1).cast("long"))
    placed = running_total(sized, ["shuffle", "doc_id"], "one", "position", by=["bucket"])
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1)))).cast("long")
    return (placed.withColumn("fit", fit)
            .select("doc_id", "n_tokens", "bucket", "bucket_length",
                    F.expr("(position - 1) div fit").alias("batch"), F.expr("(position - 1) % fit").alias("place"),
                    (F.col("bucket_length") - F.col("n_tokens")).alias("padding")))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into batches of similar length."""
    return pack_documents(read_table(spark, data_dir, "documents"))
