"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from flowlens.llm import ranked_search
from flowlens.llm.ranked_search import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(_terms(text))
    rows = []
    for item_id, found in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in found if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("query_bytes", [60, 1 << 20])
def test_search_equals_scoring_everything(spark, monkeypatch, query_bytes):
    """Made-up words, some frequent; ties, repeated rows, missing ids and texts, and a query of over 64 terms."""
    monkeypatch.setattr(ranked_search, "_QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    vocabulary = ["the", "THE", "é", "É", "x1", "_", "a-b", " ", "漢"] + [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choice(vocabulary[:rng.choice([5, 20, 99])]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (2**62 + 1, texts[7]), (None, texts[7]), (None, None), (900, ""), (901, "the " * 5000), (902, "...")]
    items = [(i, rng.choice(texts)) for i in range(12)] + [(20, " ".join(vocabulary)), (21, None), (22, "nowhere"), (3, "w1 w2"), (None, "w3 É")]
    docs_frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3)
    got = search(docs_frame, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(docs, items, 4)


def test_no_documents_or_no_queries_find_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert search(none, one.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert search(one, none.withColumnRenamed("doc_id", "item_id")).isEmpty()


def test_given_benchmark_equals_scoring_everything(spark, sf0001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranked_search.benchmark_sources(spark, sf0001).collect()), key=str) == _plain(docs, items, 10)
