"""Suffix arrays of byte strings in numpy: order, common prefixes and equal strings."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` (bytes) sorted by all that follows from there on, and each one's rank.

    Larsson and Sadakane's refinement: positions sorted by their first h bytes
    fall into groups of equal ones, numbered by where the group begins.  The
    group number h bytes further on sorts a group by twice as many bytes, and
    only groups of several positions are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(keys, kind="stable")
    group = np.zeros(n + 1, dtype=np.int64)     # the last entry, -1, stands for what lies behind the end
    group[-1] = -1
    group[order] = _begins(keys[order][1:] != keys[order][:-1], np.arange(n))
    sorted_by = 8
    while True:
        own = group[order]
        single = np.concatenate([own[1:] != own[:-1], [True]]) & np.concatenate([[True], own[1:] != own[:-1]])
        places = np.nonzero(~single)[0]
        if not len(places):
            break
        which, further = order[places], group[np.minimum(order[places] + sorted_by, n)]
        again = np.lexsort((further, group[which]))
        which, further = which[again], further[again]
        order[places] = which
        own = group[which]
        group[which] = _begins((own[1:] != own[:-1]) | (further[1:] != further[:-1]), places)
        sorted_by *= 2
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    return order, rank


def _begins(differs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For sorted entries at ``places``: where the group of equal ones that each belongs to begins."""
    return np.maximum.accumulate(np.where(np.concatenate([[True], differs]), places, 0))


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """For each position in ``order``, the bytes it shares with the one before it, up to ``limit``.

    Kasai's method: a position shares at least one byte less than the position
    before it in the text did, so comparing goes on from there.  All texts, which
    begin at ``starts``, are walked through at once, each from its first byte.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(limit + 1, dtype=np.uint8)])
    before = np.concatenate([[-1], order[:-1]])
    lengths = np.diff(np.append(starts, n))
    shared = np.zeros(n, dtype=np.int64)
    walk = np.argsort(-lengths, kind="stable")
    at, left, common = starts[walk], lengths[walk], np.zeros(len(starts), dtype=np.int64)
    step = 0
    while len(at := at[:np.searchsorted(-left, -step)]):
        common = np.maximum(common[:len(at)] - 1, 0)
        other = before[rank[at]]
        common[other < 0] = 0
        going = np.nonzero(other >= 0)[0]
        while len(going):
            l, a, b = common[going], at[going], other[going]
            same = (l < limit) & (np.maximum(a, b) + l < n) & (padded[a + np.minimum(l, limit)] == padded[np.minimum(b + l, n)])
            going = going[same]
            common[going] += 1
        shared[rank[at]] = common
        at = at + 1
        step += 1
    return shared
