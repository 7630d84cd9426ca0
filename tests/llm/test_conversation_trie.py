"""Tree contraction and the conversation trie against plain walks over small made-up trees and chats."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flowlens.llm.conversation_trie import conversation_trie, list_checksums
from flowlens.llm.trees import subtree_totals


def _plain_totals(parents, values):
    totals = Counter()
    for node in parents:
        at = node
        while at is not None:
            totals[at] += values[node]
            at = parents.get(at)
    return dict(totals)


@pytest.mark.parametrize("shape", ["chain", "star", "comb", "random", "several roots"])
def test_subtree_totals_equal_a_plain_walk(spark, shape):
    rng = random.Random(shape)
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "comb": lambda i: i - 2 if i % 2 == 0 or i == 1 else i - 1,
             "random": lambda i: rng.randrange(i), "several roots": lambda i: None if i % 9 == 0 else i - rng.randint(1, min(i, 3))}[shape]
    parents = {i: (above(i) if i and (above(i) or 0) >= 0 else None) for i in range(70)}
    values = {i: rng.randint(0, 50) for i in parents}
    forest = spark.createDataFrame([(i, p, values[i]) for i, p in parents.items()], "node long, parent long, worth long")
    assert {r["node"]: r["worth"] for r in subtree_totals(forest, ["worth"]).collect()} == _plain_totals(parents, values)


def test_a_circle_of_parents_is_an_error(spark):
    with pytest.raises(ValueError, match="circle"):
        subtree_totals(spark.createDataFrame([(1, 2, 1), (2, 1, 1), (3, None, 1)], "node long, parent long, x long"), ["x"])


def _plain_trie(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in inside),
                     sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in inside),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in inside if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_trie_equals_a_plain_one(spark):
    """Made-up chats: copies, one that ends where another goes on, a long one, NULLs, turns out of order, none at all."""
    rng = random.Random(2)
    roles = ["user", "assistant"]
    chats = {i: [(roles[k % 2], rng.choice(["hi", "hé", ""])) for k in range(rng.randint(1, 5))] for i in range(30)}
    chats |= {40: [("user", "hi")] * 40, 41: [("user", "hi")] * 25, 42: [], 43: [("", ""), ("user", "")]}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x", 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(tuple(r) for r in conversation_trie(turns, ids).collect()) == _plain_trie(chats)


def test_repeated_turns_count_each_and_no_turns_give_no_node(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert sorted(tuple(r)[:4] for r in conversation_trie(turns).collect()) == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 1)]
    assert conversation_trie(turns.where("false")).isEmpty()


def test_checksums_of_lists_that_span_ranges(spark):
    rows = [("a", i) for i in range(500)] + [("b", 7), (None, 3)]
    got = {r["k"]: r["sha256"] for r in list_checksums(spark.createDataFrame(rows, "k string, v long").repartition(4), ["k"], "v").collect()}
    assert got == {k: hashlib.sha256(",".join(str(v) for j, v in rows if j == k).encode()).hexdigest() for k in ("a", "b", None)}
