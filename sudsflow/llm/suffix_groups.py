"""Suffix arrays by grouping suffixes on their Lyndon prefixes, in linear time.

The Lyndon prefix of a suffix reaches up to the next smaller suffix. Groups of suffixes
with equal known prefixes are kept in order. They are processed from the greatest down:
each member prolongs the prefix of the nearest earlier suffix in a smaller group, which
then moves to a new group just above its old one. Afterwards every suffix is put into
its group's next free place when the next smaller suffix has been placed.
"""

from __future__ import annotations

import numpy as np


def _moves(group: list[int], prolonged: list[int]) -> list[tuple[int, list[int]]]:
    """Suffixes whose prefix grows, by their old group and by how often it grows; most often first."""
    if len(prolonged) < 2:
        return [(group[i], [i]) for i in prolonged]
    times: dict[int, int] = {}
    for i in prolonged:
        times[i] = times.get(i, 0) + 1
    moved: dict[tuple[int, int], list[int]] = {}
    for i, n in times.items():
        moved.setdefault((n, group[i]), []).append(i)
    return [(old, sorted(moved[n, old])) for n, old in sorted(moved, reverse=True)]


def _grouped(symbols: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Group of each suffix, previous smaller suffix of each, and the groups in ascending order."""
    kinds, first = np.unique(symbols, return_inverse=True)
    group: list[int] = first.tolist()
    order = np.argsort(first, kind="stable")
    members: list[list[int]] = [m.tolist() for m in np.split(order, np.cumsum(np.bincount(first))[:-1])]
    above, below = list(range(1, len(kinds) + 1)), list(range(-1, len(kinds) - 1))
    above[-1] = -1
    before = [-1] * len(group)
    settled = bytearray(len(group))
    current = top = len(kinds) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            earlier = i - 1
            while earlier >= 0 and settled[earlier]:
                earlier = before[earlier]
            if earlier >= 0 and group[earlier] == current:
                earlier = before[earlier]
            before[i] = earlier
        for i in own:
            settled[i] = 1
        for old, rows in _moves(group, [before[i] for i in own if before[i] >= 0]):
            new = len(members)
            members.append(rows)
            for i in rows:
                group[i] = new
            higher = above[old]
            above.append(higher)
            below.append(old)
            above[old] = new
            if higher >= 0:
                below[higher] = new
            else:
                top = new
        current = below[current]
    ascending = []
    while top >= 0:
        ascending.append(top)
        top = below[top]
    return group, before, ascending[::-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order; a suffix that ends first is smaller."""
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    group, before, ascending = _grouped(symbols)
    rank = np.empty(max(ascending) + 1, np.int64)
    rank[ascending] = np.arange(len(ascending))
    place_of = rank[group]
    free = (np.cumsum(np.bincount(place_of, minlength=len(ascending))) - np.bincount(place_of, minlength=len(ascending))).tolist()
    ranks: list[int] = place_of.tolist()
    result = [0] * n
    at, own, i = 0, -1, n
    while True:
        earlier = i - 1
        while earlier >= 0 and ranks[earlier] >= own:
            slot = ranks[earlier]
            result[free[slot]] = earlier
            free[slot] += 1
            earlier = before[earlier]
        if at == n:
            return np.array(result)
        i = result[at]
        own = ranks[i]
        at += 1
