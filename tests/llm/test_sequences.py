"""Token ids against the plain tokenizer, and packed sequences against what must hold for them."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlens.llm import tokens
from flowlens.llm.bins import best_fit, pack
from flowlens.llm.sequences import document_sequences, place, sequences, token_pieces
from flowlens.llm.tokens import WordTokenizer

# Made-up texts: other kinds of white space, marks, special tokens' names, none at all.
TEXTS = ["", None, "  \n", "One two, two!", "a\u00a0b c\x1cd e\x85f", "\u0130stanbul e\u0301 \u0308x \u03a3\u03a3", "it's don't <|endoftext|> 123abc", "two, two. x\u030c, \u01f0, 5, \u00b2. dogs' dogs'. a's. <\u0338 r\u00e9, re\u0301!? #two, &&",
         "tab\t\x0b\x0cz \x01 a\x01b \x01\x01", "\u017f \u212b \ufb01 \u6f22\u5b57 \U0001f600", "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("most_words", [4, 40, 1000])
def test_words_encoded_once_give_the_ids_of_whole_texts(tokenizer_file, monkeypatch, most_words):
    monkeypatch.setattr(tokens, "_MOST_WORDS", most_words)
    encoder = WordTokenizer(tokenizer_file)
    for texts in (TEXTS[:1], TEXTS, TEXTS[::-1]):
        assert [ids.tolist() + [1] for ids in encoder.encode(texts)] == [_plain_ids(tokenizer_file, text) for text in texts]


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _fewest(sizes, capacity):
    """The smallest number of bins, by trying every way."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    return 1 + min(_fewest([s for i, s in enumerate(rest) if i not in chosen], capacity)
                   for k in range(len(rest) + 1) for chosen in combinations(range(len(rest)), k)
                   if first + sum(rest[i] for i in chosen) <= capacity)


def test_few_pieces_need_as_few_bins_as_possible():
    rng = random.Random(5)
    extra = 0
    for _ in range(60):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 8))]
        bins = pack(sizes, 20)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes))) and all(sum(sizes[i] for i in b) <= 20 for b in bins)
        extra += len(bins) - _fewest(sizes, 20)
    assert extra <= 1


def test_exchanges_empty_bins_that_best_fit_leaves():
    rng = random.Random(1)
    sizes = [rng.randint(700, 2400) for _ in range(4000)]
    least = -(-sum(sizes) // 4096)
    assert len(pack(sizes, 4096)) - least < (len(best_fit(sizes, 4096)) - least) / 2


def test_packed_documents_round_trip(spark, tokenizer_file):
    rows = [(i, text, 7) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], 7), (None, "no id", 7), (2**62 + 1, "large id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int").repartition(3)
    placed = place(token_pieces(docs, tokenizer_file, capacity=500), capacity=500)
    packed = {r["sequence_id"]: np.frombuffer(bytes(r["ids"]), "<u4") for r in sequences(placed).collect()}
    texts, filled = {}, {}
    for r in placed.collect():
        ids = packed[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert ids.astype("<u4").tobytes() == bytes(r["ids"])
        texts.setdefault(r["doc_id"], []).append((r["piece"], r["start"], ids.tolist()))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 500
    for doc_id, text, _ in rows:
        copies = 2 if doc_id == 3 else 1
        pieces = sorted(texts[doc_id])[::copies]
        assert len(texts[doc_id]) == copies * len(pieces) and [i for _, _, ids in pieces for i in ids] == _plain_ids(tokenizer_file, text)
        assert [(piece, start) for piece, start, _ in pieces] == [(k, 500 * k) for k in range(len(pieces))]
    total = sum(len(_plain_ids(tokenizer_file, text)) for _, text, _ in rows)
    assert len(packed) == -(-total // 500)


def test_no_documents_need_no_sequence(spark, tokenizer_file):
    assert place(token_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file)).isEmpty()


def test_checksums_of_the_given_documents(spark, sf0001, tokenizer_file):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    for r in document_sequences(spark, sf0001).where("doc_id < 40").collect():
        ids = np.array(_plain_ids(tokenizer_file, texts[r["doc_id"]])[r["start"]:r["start"] + 4096], dtype="<u4")
        assert (len(ids), zlib.crc32(ids.tobytes())) == (r["length"], r["ids_crc32"])
