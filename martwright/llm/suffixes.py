"""Suffix arrays and common prefixes over integer sequences, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(values: np.ndarray, known: int = 1, end_last: bool = False) -> np.ndarray:
    """Starts of all suffixes in sorted order, by Larsson-Sadakane refinement.

    Suffixes are grouped by a known prefix length; each pass doubles it by sorting
    the members of every unfinished group by the group that follows them. Suffixes
    alone in their group are never touched again. Each value may already stand for
    the ``known`` symbols that begin at its place. The end of the sequence sorts before
    every symbol, or with ``end_last`` behind.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    group = np.empty(n + 1, np.int64)  # place of the group's last member
    group[n] = n if end_last else -1
    in_order = values[order]
    last = np.flatnonzero(np.append(in_order[1:] != in_order[:-1], True)[:n])
    group[order] = np.repeat(last, np.diff(last, prepend=-1))
    open_places = np.flatnonzero(np.repeat(np.diff(last, prepend=-1) > 1, np.diff(last, prepend=-1)))
    length = known
    while len(open_places):
        members = order[open_places]
        keys = group[members] * (n + 2) + group[np.minimum(members + length, n)] + 1
        sort = np.argsort(keys, kind="stable")
        members, keys = members[sort], keys[sort]
        order[open_places] = members
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        sizes = np.diff(ends, prepend=-1)
        group[members] = np.repeat(open_places[ends], sizes)
        open_places = open_places[np.repeat(sizes > 1, sizes)]
        length *= 2
    return order


def common_prefixes(values: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before, up to ``limit``.

    Kasai's observation: the suffix one place to the right of a shared prefix of
    length l shares at least l - 1. So only suffixes whose left neighbours differ are
    compared, and one in ``limit`` besides, up to twice the limit; all others follow.
    """
    n = len(values)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    fresh = np.flatnonzero((place % limit == 0) | (before <= 0) | (values[place - 1] != values[np.maximum(before, 1) - 1]))
    shared = np.zeros(len(fresh), np.int64)
    going = np.flatnonzero(before[fresh] >= 0)
    while len(going):
        a, b = fresh[going] + shared[going], before[fresh[going]] + shared[going]
        inside = np.maximum(a, b) < n
        going = going[inside]
        going = going[values[a[inside]] == values[b[inside]]]
        shared[going] += 1
        going = going[shared[going] < 2 * limit]
    source = np.zeros(n, np.int64)
    source[fresh] = np.arange(len(fresh))
    source = np.maximum.accumulate(source)
    by_place = np.maximum(shared[source] - (place - fresh[source]), 0)
    by_place[before < 0] = 0
    return np.minimum(by_place[order], limit)
