"""Exact distributed quantiles, connected components and the approximate
depositor jobs, each against a brute-force computation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from flowlens.operators.graph import connected_components
from flowlens.operators.quantiles import grouped_quantiles


def test_grouped_quantiles_equal_numpy_with_a_hot_group_and_ties(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]          # one group holds most rows, many ties
    rows += [(f"g{i % 7}", rng.random() * 100) for i in range(700)]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.0, "p100": 1.0}
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12), (g, name)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent if any(v in e and e[0] != e[1] for e in edges)}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)]              # long path: many rounds
    rand = [(f"w{rng.randint(0, 60):03d}", f"w{rng.randint(0, 60):03d}") for _ in range(50)]
    edges = chain[::-1] + rand + [("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert {v: c for v, (c, _) in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(s == sizes[c] for c, s in got.values())
    assert "x" not in got
