"""Ranked lexical search: the best documents for each query text, by weighted terms and document length.

Each task holds a table of which document has which query terms.  For a query it
groups the documents by the set of terms that they have, as a bit mask.  All
documents of a mask score at most the sum of what its terms give at best, so
masks are taken by descending maximum, and once the k best scores found are out
of reach for the next mask, no other document needs a score.

All scores are whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.session import checkpoint_root

_QUERY_BYTES = 1 << 20      # query text searched for in one pass over the documents
# ASCII letters and digits and all other characters make up terms; the rest of ASCII separates them.
_TO_TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with only A-Z in lower case; none for NULL."""
    return (text or "").encode().translate(_TO_TERMS).split()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _postings(numbers: dict[bytes, int]):
    """missing, id, text -> missing, id, n (terms with repeats), and which query terms occur how often; texts without a term are left out."""
    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for missing, doc_id, text in zip(batch["missing"], batch["id"], batch["text"]):
                if found := terms(text):
                    known, counts = np.unique(np.array([k for k in map(numbers.get, found) if k is not None], dtype=np.int32), return_counts=True)
                    rows.append((missing, doc_id, len(found), known.tobytes(), counts.astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["missing", "id", "n", "terms", "counts"])
    return postings


def _document_counts(n_terms: int):
    """How many documents of a partition have each term."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype=np.int32), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "df": total[found]})
    return counts


class _Block:
    """The query terms of some documents, by document and by term."""

    def __init__(self, batch: pd.DataFrame, n_docs: int, n_all_terms: int):
        self.missing, self.ids = batch["missing"].to_numpy(), batch["id"].to_numpy()
        self.sizes = batch["terms"].map(len).to_numpy(dtype=np.int64) // 4
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.term = np.frombuffer(b"".join(batch["terms"]), dtype=np.int32)
        often = np.frombuffer(b"".join(batch["counts"]), dtype=np.int32).astype(np.int64)
        length = 10 + 90 * batch["n"].to_numpy(dtype=np.int64) * n_docs // n_all_terms
        doc = np.repeat(np.arange(len(batch)), self.sizes)
        self.gain = 1_000_000_000 * often // (1000 * often + 8 * length[doc])
        order = np.argsort(self.term, kind="stable")
        self.present, first = np.unique(self.term[order], return_index=True)
        self.docs_of = np.split(doc[order], first[1:])
        self.most = np.maximum.reduceat(self.gain[order], first) if len(first) else self.gain

    def masks(self, wanted: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a wanted term, and the highest score that their mask allows, by descending score."""
        at = np.flatnonzero(np.isin(self.present, wanted))
        masks = np.zeros((len(self.ids), len(at) // 64 + 1), dtype=np.uint64)
        for bit, k in enumerate(at):
            masks[self.docs_of[k], bit // 64] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(axis=1))
        distinct, group = np.unique(masks[docs], axis=0, return_inverse=True) if masks.shape[1] > 1 else np.unique(masks[docs, 0], return_inverse=True)
        distinct = distinct.reshape(-1, masks.shape[1])
        highest = np.zeros(len(distinct), dtype=np.int64)
        for bit, k in enumerate(at):
            highest += (distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * (weight[self.present[k]] * self.most[k])
        highest = highest[group.ravel()]
        order = np.argsort(-highest, kind="stable")
        return docs[order], highest[order]

    def scores(self, docs: np.ndarray, wanted_weight: np.ndarray) -> np.ndarray:
        entries = _ranges(self.starts[docs], self.sizes[docs])
        return np.add.reduceat(wanted_weight[self.term[entries]] * self.gain[entries], np.cumsum(self.sizes[docs]) - self.sizes[docs])


def _best(queries: list[np.ndarray], weight: np.ndarray, n_docs: int, n_all_terms: int, k: int):
    """The k best documents of a partition for each query, given as the numbers of its terms."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros((3, 0), dtype=np.int64)] * len(queries)       # score, whether the id is missing, id
        for batch in batches:
            block = _Block(batch, n_docs, n_all_terms)
            for q, wanted in enumerate(queries):
                wanted_weight = np.zeros(len(weight), dtype=np.int64)
                wanted_weight[wanted] = weight[wanted]
                docs, highest = block.masks(wanted, weight)
                at, step = 0, 64
                while at < len(docs) and (found[q].shape[1] < k or highest[at] >= found[q][0, -1]):
                    some = docs[at:at + step]
                    new = np.stack([block.scores(some, wanted_weight), block.missing[some], block.ids[some]])
                    both = np.concatenate([found[q], new[:, new[0] > 0]], axis=1)
                    found[q] = both[:, np.lexsort((both[2], both[1], -both[0]))[:k]]
                    at, step = at + step, 2 * step
        for q, (score, missing, ids) in enumerate(found):
            if len(score):
                yield pd.DataFrame({"query": q, "missing": missing, "id": ids, "score": score})
    return best


def _search(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """One pass for the queries in ``items``: (item_id, terms)."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*[found for _, found in items])))}
    # a column with NULLs would reach Python as rounded numbers
    known = docs.select(F.col("doc_id").isNull().cast("long").alias("missing"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), "text")
    postings = known.mapInPandas(_postings(numbers), "missing long, id long, n long, terms binary, counts binary").checkpoint()
    n_docs, n_all_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(numbers), dtype=np.int64)
    for term, df in postings.select("terms").mapInPandas(_document_counts(len(numbers)), "term int, df long").groupBy("term").agg(F.sum("df")).collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    queries = [np.array(sorted(numbers[t] for t in found), dtype=np.int64) for _, found in items]
    ids = spark.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(items)], "number int, item_id long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "missing", "id")
    return (postings.mapInPandas(_best(queries, weight, n_docs, n_all_terms, k), "query int, missing long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), F.col("query") == F.col("number"))
            .select("item_id", "rank", F.when(F.col("missing") == 0, F.col("id")).alias("doc_id"), "score"))


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """docs(doc_id, text), items(item_id, text) -> (item_id, rank, doc_id, score): the k best documents for each item.

    Only scores above 0 count; equal ones go by ascending doc_id, a missing id
    last.  Repeated documents each take a rank.  Rows of ``items`` with the same
    id are one query with the terms of all of them.  NULL and empty texts find
    nothing and are not found.  Items are searched for in blocks of about 1 MB
    of text, each in a pass of its own, so any number of them fits.
    """
    checkpoint_root(docs.sparkSession)
    found, block, size = [], [], 0
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    for item_id, text in texts.toLocalIterator():
        if size + len(text) > _QUERY_BYTES and block:
            found.append(_search(docs, block, k).checkpoint())
            block, size = [], 0
        if wanted := set(terms(text)):
            block.append((item_id, wanted))
            size += len(text)
    result = _search(docs, block, k) if block else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.union(part)
    return result


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: where its text may have leaked into the corpus."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
