"""Stretches of a text that repeat the same words over and over.

A run is a stretch of at least ``LEAST_WORDS`` words and two periods in which words one
period apart are equal, and which no neighbouring word extends. In a run every word occurs
twice or more, so a word that is alone in its part of the text splits that part. Splitting
goes on until no part has such a word; parts too short for a run are dropped. Only what is
left is compared with itself at growing distances.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words in the shortest run.
LEAST_WORDS = 12
#: Texts are searched together until they have so many words; a longer text is searched alone.
WORDS_AT_ONCE = 400_000
#: Comparisons made in one step.
STEP = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_at_rare_words(codes: np.ndarray, part: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places that are left when words alone in their part have split it, and the part of each.

    ``codes`` are numbers of words; ``part`` holds the part of each word, in ascending order.
    """
    places = np.arange(len(codes))
    while len(places):
        _, word, counts = np.unique(part * (int(codes.max()) + 1) + codes[places], return_inverse=True, return_counts=True)
        common = counts[word] > 1
        left = places[common]
        new = np.cumsum(np.append(True, (np.diff(left) != 1) | (np.diff(part[common]) != 0))[: len(left)]) - 1
        long = (np.bincount(new, minlength=1) >= least)[new] if len(left) else np.empty(0, bool)
        if len(left) == len(places) and long.all():
            break
        places, part = left[long], new[long]
    return places, part


def equal_words(codes: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words are equal from two places on, forwards (``step`` 1) or backwards (-1)."""
    most = len(codes) - second if step > 0 else first + 1
    found, size = 0, 32
    while found < most:
        size = min(2 * size, most - found)
        i, j = first + step * found, second + step * found
        if step > 0:
            differ = codes[i : i + size] != codes[j : j + size]
        else:
            differ = codes[i - size + 1 : i + 1][::-1] != codes[j - size + 1 : j + 1][::-1]
        if differ.any():
            return found + int(differ.argmax())
        found += size
    return found


def equal_windows(hashes: np.ndarray, width: int, stride: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at every ``stride`` and distances from ``low`` below ``high`` at which the same window follows."""
    padded = np.concatenate([hashes, np.zeros(high, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, high - low)
    anchors = np.arange(0, len(hashes) - low, stride)
    rows = max(1, STEP // (high - low))
    places, lags = [], []
    for begin in range(0, len(anchors), rows):
        some = anchors[begin : begin + rows]
        row, column = np.nonzero(ahead[some + low] == hashes[some][:, None])
        places.append(some[row])
        lags.append(column + low)
    places, lags = np.concatenate([*places, np.empty(0, np.int64)]), np.concatenate([*lags, np.empty(0, np.int64)])
    order = np.lexsort((places, lags))
    return places[order].astype(np.int64), lags[order].astype(np.int64)


def lag_scan(codes: np.ndarray, lengths: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs in parts that follow each other, the longest part first.

    No word number may occur in two parts. Of the equal words that a run of a given period has at
    that distance, some window starts at a multiple of the stride, so comparing there is enough; what is
    found is then measured word by word.
    """
    ends = np.cumsum(lengths)
    hashes = codes.astype(np.uint64) * _FACTOR
    hashes ^= hashes >> np.uint64(29)
    factor, width = np.array([0xD6E8FEB86659FD93], np.uint64), 1
    found: list[tuple[int, int, int]] = []
    known = set()
    owner, owned = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
    low, high = 1, least // 2
    while True:
        shortest = max(least, 2 * low)
        end = int(ends[np.searchsorted(-lengths, -shortest, side="right") - 1]) if len(lengths) and lengths[0] >= shortest else 0
        if not end:
            return found
        equal = max(least - high + 1, low)
        while 3 * width <= equal:
            hashes = hashes[:-width] + factor * hashes[width:] if len(hashes) > width else hashes[:0]
            factor, width = factor * factor, 2 * width
        places, lags = equal_windows(hashes[:end], width, equal - width + 1, low, high)
        keys, at = lags * len(codes) + places, 0
        while at < len(keys):
            place, lag = int(places[at]), int(lags[at])
            run = found[owner[place]] if owner[place] >= 0 else (0, 0, 1)
            if lag % run[2] == 0 and place + lag < run[1]:
                stop = run[1] - lag
            else:
                stop = place + equal_words(codes, place, place + lag, 1)
                start = place + 1 - equal_words(codes, place, place + lag, -1) if stop > place else place
                if stop - start >= max(least - lag, lag) and (start, stop + lag) not in known:
                    known.add((start, stop + lag))
                    length = stop + lag - start
                    shorter = np.flatnonzero(owned[start : stop + lag] < length) + start
                    owner[shorter], owned[shorter] = len(found), length
                    found.append((start, stop + lag, lag))
            at = max(at + 1, int(np.searchsorted(keys, lag * len(codes) + stop)))
        low, high = high, 2 * high


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs of each text, given as words, in order of start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = np.empty(int(sizes.sum()), np.int64)
    firsts = np.cumsum(sizes) - sizes
    for words, first in zip(texts, firsts):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        codes[first : first + len(words)] = [numbers[word] for word in words]
    places, part = split_at_rare_words(codes, np.repeat(np.arange(len(texts)), sizes), least)
    if not len(places):
        return runs
    lengths = np.bincount(part)
    order = np.lexsort((part, -lengths[part]))
    places, part = places[order], part[order]
    scanned = lag_scan(part * (int(codes.max()) + 1) + codes[places], np.sort(lengths)[::-1], least)
    for start, end, period in scanned:
        text = int(np.searchsorted(firsts, places[start], side="right")) - 1
        runs[text].append((int(places[start] - firsts[text]), end - start, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces; of every run only the first period stays."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text without repetitions, for each row.

    Words are what stands between spaces, tabs and line ends. A text that is NULL or has no word has no runs and
    an empty ``collapsed``. Rows are judged alone, so repeated rows and ids give equal results; other
    columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, texts, size = 0, [], 0
            for row, value in enumerate(batch.column(1)):
                texts.append((value.as_py() or b"").split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or row == batch.num_rows - 1:
                    runs = runs_of_texts(texts, least)
                    kept = pa.array([collapsed(*pair) for pair in zip(texts, runs)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), _as_arrow(runs), kept], ["doc_id", "runs", "collapsed"])
                    begin, texts, size = row + 1, [], 0

    rows = documents.select(documents[doc_id].alias("doc_id"), documents[text].cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", found["collapsed"].cast("string"))


def _as_arrow(runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, runs)])
    values = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
    fields = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)
