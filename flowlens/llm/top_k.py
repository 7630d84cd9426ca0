"""Exact top-k inner-product search by a uniform threshold in three phases.

The components of the vectors are split into ``groups``; each group scores on
its own, and a vector's score is the sum.  Vectors are compared in blocks of
queries and candidates.

1. Every block reports, for each query, the vectors that lead one of its
   groups' lists, with their full scores.  The k-th best of these over all
   blocks is a safe cutoff: at least k vectors reach it.
2. A vector that reaches the cutoff must reach cutoff / groups in some group,
   so with the cutoffs at hand each block only collects such entries.
3. The scores that are still open, those of the entries' other groups, are
   added exactly, and the best k that reach the cutoff go on to the ranking.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.session import checkpoint_root

_BLOCK = "ids binary, vectors binary, cutoffs binary, width int"
_ENTRY = "query_id long, vec_id long, score double"


def _pack(rows_per_block: int):
    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), rows_per_block):
                part = batch.iloc[at:at + rows_per_block]
                width = max(map(len, part["vector"]))
                vectors = np.zeros((len(part), width))
                for row, vector in zip(vectors, part["vector"]):
                    row[:len(vector)] = vector
                yield pd.DataFrame({
                    "ids": [part["vec_id"].to_numpy("int64").tobytes()], "vectors": [vectors.tobytes()],
                    "cutoffs": [part["cutoff"].to_numpy("float64").tobytes()], "width": [width]})
    return pack


def _unpack(ids: bytes, vectors: bytes, width: int, to_width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype="int64")
    return ids, np.pad(np.frombuffer(vectors).reshape(len(ids), width), ((0, 0), (0, to_width - width)))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def _compare(k: int, groups: int, leaders_only: bool):
    """Entries of each pair of blocks: the groups' leaders, or all that can reach the cutoff."""
    def entries(batches):
        for batch in batches:
            for pair in batch.itertuples(index=False):
                width = max(pair.width, pair.q_width)
                ids, vectors = _unpack(pair.ids, pair.vectors, pair.width, width)
                q_ids, queries = _unpack(pair.q_ids, pair.q_vectors, pair.q_width, width)
                cutoffs = np.frombuffer(pair.q_cutoffs)[:, None]
                parts = [queries[:, g::groups] @ vectors[:, g::groups].T for g in range(groups)]
                listed = np.zeros(parts[0].shape, dtype=bool)
                own = q_ids[:, None] == ids[None, :]
                for part in parts:
                    if leaders_only:
                        top = min(k, len(ids))
                        lead = np.argpartition(np.where(own, -np.inf, part), len(ids) - top, axis=1)[:, len(ids) - top:]
                        np.put_along_axis(listed, lead, True, axis=1)
                    else:
                        listed |= part >= cutoffs / groups
                row, column = np.nonzero(listed & ~own)
                score = sum(part[row, column] for part in parts)
                kept = np.nonzero(score >= cutoffs[row, 0])[0]
                kept = kept[_best(row[kept], ids[column[kept]], score[kept], k)]
                yield pd.DataFrame({"query_id": q_ids[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]})
    return entries


def _whole(score: Column) -> Column:
    """A score as a 64-bit number; the nearest one if it is out of range."""
    return (F.when(score >= float(1 << 63), F.lit((1 << 63) - 1)).when(score <= -float(1 << 63), F.lit(-(1 << 63)))
            .otherwise(score.cast("long")))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, groups: int = 2, query_block: int = 512,
                candidate_block: int = 4096) -> DataFrame:
    """vectors(vec_id, vector), queries(vec_id, vector) -> (query_id, rank, vec_id, score), the k best each.

    A vector never answers the query of its own id.  Ties go to the smaller id.
    Shorter vectors count as filled up with zeros.  Whole-number components
    below 2^26 or so give exact scores; scores out of the range of 64-bit numbers
    become the nearest one.  Repeated candidate rows each take a
    rank; a repeated query row changes nothing.
    """
    checkpoint_root(vectors.sparkSession)
    no_cutoff = F.lit(float("-inf"))
    queries = queries.dropDuplicates(["vec_id"]).select("vec_id", "vector")
    candidates = vectors.select("vec_id", "vector", no_cutoff.alias("cutoff")) \
        .mapInPandas(_pack(candidate_block), _BLOCK).checkpoint()

    def compared(with_cutoffs: DataFrame, leaders_only: bool) -> DataFrame:
        blocks = with_cutoffs.mapInPandas(_pack(query_block), _BLOCK)
        pairs = candidates.crossJoin(blocks.select(*[F.col(c).alias(f"q_{c}") for c in blocks.columns]))
        return pairs.mapInPandas(_compare(k, groups, leaders_only), _ENTRY)

    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    leaders = compared(queries.withColumn("cutoff", no_cutoff), True).withColumn("rank", F.row_number().over(by_score))
    cutoffs = leaders.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    bounded = queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left") \
        .select("vec_id", "vector", F.coalesce("cutoff", no_cutoff).alias("cutoff")).checkpoint()
    return (compared(bounded, False).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", _whole(F.col("score")).alias("score")))


def whole_number_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """embeddings(vec_id, embedding) -> vectors of floor(scale * x), without NULL or non-finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_number_vectors(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
