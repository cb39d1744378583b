"""FM-index over a sequence of integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64)
    order = np.argsort(rank, kind="stable")
    step = 1
    while n and rank.max() < n - 1:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if step >= n:
            break
    return order


class FmIndex:
    """Burrows-Wheeler transform in a wavelet matrix, with sampled suffix positions.

    The text gets an end mark smaller than every symbol, so each row of the index is
    one suffix. Symbols are integers from 1.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        counts = np.bincount(text)
        self.first_row = np.concatenate([[0], np.cumsum(counts)])
        self.sampled = order % sample_rate == 0
        self.sample_slot = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self._build_levels(int(text.max()))

    def _build_levels(self, largest: int) -> None:
        self.levels = []
        column = self.last
        for bit in reversed(range(max(1, largest.bit_length()))):
            ones = (column >> bit) & 1
            before = np.zeros(len(column) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(column) - int(before[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        symbols = np.arange(largest + 1)
        self.group_start = self._descend(symbols, np.zeros(largest + 1, np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            up = ones[rows]
            rows = np.where((symbols >> bit) & 1, zeros + up, rows - up)
        return rows

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of ``symbols`` plus how often each occurs in the transform before ``rows``."""
        return self.first_row[symbols] + self._descend(symbols, rows) - self.group_start[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row interval of each phrase; rows of ``phrases`` are right-aligned and padded with zeros."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        width = phrases.shape[1]
        for back in range(width):
            live = np.flatnonzero((lengths > back) & (low < high))
            symbols = phrases[live, width - 1 - back]
            known = symbols < len(self.first_row) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live] = self.step(symbols, low[live])
            high[live] = self.step(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to the nearest sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        rows, waiting, walked = rows.copy(), np.arange(len(rows)), 0
        while len(waiting):
            found = self.sampled[rows]
            positions[waiting[found]] = self.samples[self.sample_slot[rows[found]]] + walked
            rows, waiting = rows[~found], waiting[~found]
            rows = self.step(self.last[rows], rows)
            walked += 1
        return positions
