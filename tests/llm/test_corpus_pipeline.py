"""The corpus pipeline on invented documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from flowlens.llm import mixing


def test_stages_hand_on_documents_and_take_effect(spark, tmp_path):
    """Invented texts: ten good ones, a copy, a near copy, one of symbols, one too short."""
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randint(0, 999)}é" for _ in range(120)) for _ in range(10)]
    texts += [texts[0], texts[1] + " end", "## %% " * 60, "short", None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 10), 0) for i in range(15)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS, name
        if name == "near duplicates":
            assert {r["doc_id"] for r in docs.collect()} >= set(range(10)) and docs.where("doc_id in (10, 12, 13, 14)").isEmpty()
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(12))


def test_stages_take_repeated_rows_and_documents_without_an_id(spark, tmp_path):
    """Invented texts: two documents come three times, and four rows have no id, two of them equal."""
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(100)) for _ in range(9)]
    rows = [(i if i < 6 else None, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], rows[1], rows[1], rows[8]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).checkpoint()
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def counts(df):
        return Counter((r["doc_id"], r["text"]) for r in df.collect())

    everything = counts(docs)
    assert counts(corpus_pipeline.keep_good(spark, docs, str(tmp_path))) == everything
    assert counts(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))) == Counter(set(everything))
    assert sum(counts(corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))).values()) == len(rows)
    taken = mixing.mix_sources(docs).agg({"copies": "sum"}).first()[0]
    mixed = counts(corpus_pipeline.mix_sources(spark, docs, str(tmp_path)))
    assert sum(mixed.values()) == taken and all(n <= 2 * everything[row] for row, n in mixed.items())
    assert corpus_pipeline.pack(spark, docs, str(tmp_path)).count() == len(rows)
