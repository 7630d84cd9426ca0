"""Corpus jobs against brute-force versions on small made-up documents, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from flowlens.llm import (
    mixing, packing, page_text, quality_model, quality_rules, repeated_text, sharding, simhash, suffixes, top_k, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, shuffle long, size string"


def _text(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "né", "of", "the"]) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: NULL, empty, blank, short, copies, near copies, shared passages and a long one."""
    rng = random.Random(5)
    shared, base = _text(rng, 20), _text(rng, 150)
    out = [None, "", " \n\t ", "one", "two words", base, base, base + " tail", base.replace("alpha", "Alpha", 1),
           _text(rng, 30) + " " + shared, shared + "\n" + _text(rng, 40), "same line here\n" * 30, "é" * 80, "x" + "é" * 80,
           "er " * 400, _text(rng, 6000)]
    return dict(enumerate(out + [_text(rng, rng.randint(5, 80)) for _ in range(24)], 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use for themselves."""
    rows = [(i, t, "en", [None, "a", "b", "a"][i % 4], len(t or ""), "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_have_equal_rows_and_the_corpus_mixture(docs, texts):
    got = _by_id(sharding.assign_shards(docs, shards=4))
    per_shard = Counter(r["shard"] for r in got.values())
    assert len(got) == len(texts) and max(per_shard.values()) - min(per_shard.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got.values()) == [(s, k) for s in range(4) for k in range(per_shard[s])]
    mixture = Counter((r["source"], r["shard"]) for r in got.values())
    for source in (None, "a", "b"):
        counts = [mixture[source, s] for s in range(4)]
        assert max(counts) - min(counts) <= 2


def test_mix_meets_targets_within_half_a_document(docs):
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs.repartition(5)).orderBy("doc_id").collect() or \
        sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values()) and all(0 <= r["copies"] <= 2 for r in rows)


def test_source_targets_reshare_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [5, 2, 1], 1.5, 2).collect()}
    # a stops at 20; b and the NULL source share the rest 2 : 1
    assert got == {"a": 20.0, "b": pytest.approx(2245 * 2 / 3), None: pytest.approx(2245 / 3)}


def test_buckets_have_the_least_padding_of_all_choices():
    from itertools import combinations
    histogram = [(3, 5, 15), (4, 1, 4), (9, 7, 63), (20, 2, 40), (21, 9, 189), (50, 1, 50)]

    def padded(ends):
        return sum(rows * min(e for e in ends if e >= n) for n, rows, _ in histogram)

    best = min(padded((*c, 50)) for k in range(3) for c in combinations([3, 4, 9, 20, 21], k))
    assert padded(packing.bucket_lengths(histogram, 3)) == best


def test_batches_stay_within_the_budget(docs, texts):
    rows = packing.pack_documents(docs, buckets=4, batch_tokens=300).collect()
    assert len(rows) == len(texts)
    batches = {}
    for r in rows:
        batches.setdefault((r["bucket"], r["batch"]), []).append(r)
    assert all(len(b) == 1 or len(b) * b[0]["bucket_length"] <= 300 for b in batches.values())
    assert all(sorted(r["place"] for r in b) == list(range(len(b))) and min(r["padding"] for r in b) >= 0 for b in batches.values())


def test_text_statistics_equal_a_plain_count(docs, texts):
    got = _by_id(quality_rules.text_statistics(docs))
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), len(covered), len(lines) - len(set(lines)))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_repeat_words", "n_dup_lines")) == expected, i


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented good texts, and bad ones full of symbols."""
    rng = random.Random(9)
    good = [_text(rng, rng.randint(25, 120)) for _ in range(150)]
    bad = [" ".join(w + "###" for w in _text(rng, rng.randint(25, 120)).split()) for _ in range(60)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int").checkpoint()
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_learned_rules_reject_bad_documents_and_keep_good_ones(labelled):
    got = _by_id(quality_rules.judge_documents(*labelled))
    assert all(got[i]["kept"] for i in range(150)) and not any(got[i]["kept"] for i in range(150, 210))


def test_without_labels_only_the_base_rules_hold(labelled):
    judged = quality_rules.judge_documents(labelled[0], labelled[1].where("false"))
    assert judged.where("kept = base_failed").isEmpty()


def test_quality_scores_tell_held_out_documents_apart(labelled):
    got = _by_id(quality_model.score_quality(*labelled))
    held = [r for r in got.values() if r["held_out"]]
    assert held and all(r["predicted"] == int(r["doc_id"] < 150) for r in held)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_covering_masks_meet_every_pair_of_positions():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A bb Ccc a BB ccc dd".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint("A bb Ccc a\tBB ccc dd\n") % 2 ** 64 == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


@pytest.mark.parametrize("radius", [1, 2])
def test_links_give_the_components_of_all_near_pairs(spark, radius):
    rng = random.Random(3)
    prints = {0, 18}        # two bits apart
    for _ in range(40):     # chains of fingerprints, one to three bits apart
        p = rng.getrandbits(64)
        for _ in range(6):
            prints.add(p)
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()

    def groups(pairs):
        parent = {p: p for p in signed}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[max(find(a), find(b))] = min(find(a), find(b))
        return {p: find(p) for p in signed}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= radius]
    assert groups([(r["a"], r["b"]) for r in links]) == groups(near)


def test_near_duplicates_group_copies_and_empty_texts(docs):
    got = {i: r["component_id"] for i, r in _by_id(simhash.near_duplicates(docs)).items()}
    assert got[1] == got[2] == got[3] == 1 and got[5] != got[6] == got[7] == got[9] == 6


def test_near_duplicates_keep_large_ids_beside_missing_ones(spark):
    rows = [(2**62 + 1, "one text"), (2**62 + 3, "one text"), (None, "one text"), (None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2**62 + 1, 2**62 + 1), (2**62 + 3, 2**62 + 1), (None, 2**62 + 1), (None, None)], key=str)


def test_large_components_give_the_nearest_whole_score(spark):
    vectors = spark.createDataFrame([(1, [1e30, 1.0]), (2, [1e30, 0.5]), (3, [-1e30, 0.0]), (4, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    found = top_k.exact_top_k(top_k.whole_number_vectors(vectors), top_k.whole_number_vectors(vectors.where("vec_id = 1")))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -2**63)]


def test_suffix_order_and_common_prefixes():
    rng = random.Random(1)
    for size in (1, 7, 300):
        text = bytes(rng.choice(b"ab\0") for _ in range(size))
        data = np.frombuffer(text, dtype=np.uint8)
        order, rank = suffixes.suffix_order(data)
        assert [text[i:] for i in order] == sorted(text[i:] for i in range(size))
        shared = suffixes.common_prefixes(data, order, rank, np.array([0]), 5)
        for k in range(1, size):
            a, b = text[order[k - 1]:][:5], text[order[k]:][:5]
            assert shared[k] == next((n for n in range(5) if a[n:n + 1] != b[n:n + 1] or n >= len(a)), 5)


def _plain_removal(texts, length=repeated_text.LENGTH):
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - length + 1):
            if first.setdefault(data[k:k + length], i) < i:
                gone[k:k + length] = True
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("rows_per_batch", [10_000, 7])
def test_repeated_passages_equal_a_plain_search(spark, docs, texts, rows_per_batch):
    """Batches of a few rows make anchors go on from one shard to the next."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        got = _by_id(repeated_text.remove_repeats(docs))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {i: bytes(r["kept"]) for i, r in got.items()} == _plain_removal(texts)


@pytest.mark.parametrize("rows_per_batch", [10_000, 7])
def test_passages_go_wherever_a_later_document_repeats_them(spark, rows_per_batch):
    """Invented texts: a line of the first document comes several times in later ones, in equal surroundings."""
    rng = random.Random(8)
    line, around = _text(rng, 9)[:60], [_text(rng, 12) for _ in range(6)]
    texts = {1: around[0] + line + around[1], 2: (around[2] + line + around[3]) * 2, 3: (around[4] + line + around[5]) * 9}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        got = _by_id(repeated_text.remove_repeats(df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {i: bytes(r["kept"]) for i, r in got.items()} == _plain_removal(texts)


def test_strings_around_a_common_phrase_do_not_meet_in_one_task(spark, texts, monkeypatch):
    """Invented texts: one phrase in many surroundings, some of them shared."""
    rng = random.Random(4)
    phrase, around = "a phrase that stands in every text", [_text(rng, 12) for _ in range(9)]
    many = texts | {i: rng.choice(around) + phrase + rng.choice(around) for i in range(100, 160)}
    df = spark.createDataFrame(list(many.items()), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeated_text, "_SAMPLE", 1)
    monkeypatch.setattr(repeated_text, "_COMMON", 20)
    common = repeated_text.common_anchors(df.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(many), "text": [(t or "").encode() for t in many.values()]})
    grouped = Counter(a for found in repeated_text._text_anchors([batch], common) for a in found.column("anchor").to_pylist())
    assert len(common) and max(grouped.values()) < 20
    got = _by_id(repeated_text.remove_repeats(df))
    assert {i: bytes(r["kept"]) for i, r in got.items()} == _plain_removal(many)


def test_top_k_equals_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-40, 40, (300, 9)).astype(float))}
    vectors |= {i: vectors[7] for i in range(300, 340)}     # one common vector, so many ties
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>").repartition(4)
    got = top_k.exact_top_k(df, df.where("vec_id % 10 = 0"), query_block=8, candidate_block=50).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    for q in range(0, 340, 10):
        assert found[q] == sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]


def test_top_k_skips_vectors_with_odd_components_and_gives_all_of_few(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-0.001, 1.0])]
    vectors = top_k.whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_k.exact_top_k(vectors, vectors).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, -256 + 128 * 256), (5, 1, 0, -256 + 128 * 256)]


def test_archive_gives_back_every_payload(spark, tmp_path):
    """Made-up pages: copies, an empty one, a large one, and one that quotes the start of a record."""
    quote = "text\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nmore\r\n" * 9
    pages = {1: "copy", 2: "copy", 3: "copy", 4: None, 5: "", 6: "é" * 5000, 7: quote, 8: "ends\r\n\r\n", 9: "WARC/1.1\r\n" * 40}
    df = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i} x\n", h) for i, h in pages.items()],
                               "page_id long, url string, html string").repartition(2)
    warc.write_archive(df, f"{tmp_path}/a", segment_bytes=64)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(spark, f"{tmp_path}/a").collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        holder = {1: 3, 2: 3, 4: 5}.get(i)
        assert got[i] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if holder else "response", holder)


def test_archive_keeps_large_ids_repeated_rows_and_missing_ones(spark, tmp_path):
    """Made-up pages; ids above 2^53 are no longer whole in floating point."""
    large = 2**62
    rows = [(large + 1, "same"), (large + 3, "same"), (large + 3, "same"), (large + 5, "other"), (None, "same"), (7, "long " * 30), (7, "same")]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in rows], "page_id long, url string, html string, holder string").repartition(2)
    warc.write_archive(pages, f"{tmp_path}/a", segment_bytes=64)
    got = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_records(spark, f"{tmp_path}/a").collect()]
    assert sorted(got, key=str) == sorted([
        (large + 1, 4, "revisit", large + 3), (large + 3, 4, "response", None), (large + 3, 4, "response", None), (large + 5, 5, "response", None),
        (None, 4, "response", None), (7, 150, "response", None), (7, 4, "revisit", large + 3)], key=str)
    text = "".join(r["value"] for r in spark.read.text(f"{tmp_path}/a", wholetext=True).collect())
    assert text.count(f"WARC-Segment-Total-Length: {150 + len(warc.HTTP_HEAD)}\r\n") == 1
    warc.write_archive(pages.where("false"), f"{tmp_path}/b")
    assert warc.read_records(spark, f"{tmp_path}/b").isEmpty()


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<%s><h1>Title &amp;
 more</h1><p>First <b>bo</b>ld&nbsp;text<p>Second<script>var a = "<p>";</script> part<!-- no > --><div id="ad-1">Buy</div>
<form><input name="q">Search</form><section class="comments"><p>Nice one</p></section></%s>
<aside>Related</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_main_text_leaves_out_what_is_no_article(spark, holder):
    pages = [(1, "u", PAGE % (holder, holder)), (2, None, None), (3, "u", ""), (4, "u", "plain words"), (5, "u", "<p>open <b 'x")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "Title & more First bold text Second part"
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and got[4] == ("plain words", 11)


WEIGHTS = {"word": 1.0, "linked word": -1.0, "other tag": -3.0}


@pytest.mark.parametrize("paragraph", ['<p class="comment-on-policy">{}</p>', '<div class="share-price">{}</div>', "<p title=it's>{}</p>", "<p data-x='>'>{}</p>"])
def test_article_keeps_paragraphs_that_only_look_like_something_else(paragraph):
    html = f"<article><p>Made-up first words.</p>{paragraph.format('It is his.')}<p>That's all.</p></article><p>it's out</p>"
    assert page_text.main_text(html, WEIGHTS) == "Made-up first words. It is his. That's all."


def test_scan_decides_the_text_where_paragraphs_stand_in_the_page():
    """Made-up notices before and after a text without an element of its own."""
    text = " ".join(["word"] * 30)
    html = f"<body><p>We use cookies.</p><hr><p>{text}</p><p>{text}</p><hr><p>Get our letter.</p></body>"
    assert page_text.main_text(html, WEIGHTS) == f"{text} {text}"
    assert page_text.main_text(html, WEIGHTS | {"word": -1.0, "other tag": -0.1}) != f"{text} {text}"


def test_best_region_has_the_highest_sum_of_all():
    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(1, 12))]
        first, last = page_text.best_region(scores)
        assert sum(scores[first:last + 1]) == max(sum(scores[i:j + 1]) for i in range(len(scores)) for j in range(i, len(scores)))


def test_empty_tables_give_empty_results(docs, labelled):
    none, labels = docs.where("false"), labelled[1]
    for result in (sharding.assign_shards(none), mixing.mix_sources(none), packing.pack_documents(none),
                   quality_rules.judge_documents(none, labels), quality_model.score_quality(none, labels),
                   simhash.near_duplicates(none), repeated_text.remove_repeats(none)):
        assert result.isEmpty()


def test_repeated_rows_all_get_a_result(docs, texts, labelled):
    twice = docs.union(docs)
    for result in (sharding.assign_shards(twice), mixing.mix_sources(twice), packing.pack_documents(twice),
                   quality_rules.judge_documents(twice, labelled[1]), quality_model.score_quality(twice, labelled[1]),
                   simhash.near_duplicates(twice), repeated_text.remove_repeats(twice)):
        assert result.count() == 2 * len(texts)


def test_documents_without_an_id_are_no_trouble(docs, labelled):
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    for result in (sharding.assign_shards(unnamed), mixing.mix_sources(unnamed), packing.pack_documents(unnamed),
                   quality_rules.judge_documents(unnamed, labelled[1]), quality_model.score_quality(unnamed, labelled[1]),
                   simhash.near_duplicates(unnamed), repeated_text.remove_repeats(unnamed)):
        assert result.count() == docs.count()
