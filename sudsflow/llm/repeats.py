"""Cut byte passages that also stand in an earlier document.

A byte goes if it lies in a string of ``length`` bytes that also occurs in a document
with a smaller id. Every such string has an anchor: its piece of ``ANCHOR`` bytes with
the smallest hash. Equal strings have equal anchors, so documents need to be compared
only where they share one. In a first exchange, shards learn which anchors occur more
than once. In a second, they send what surrounds these anchors. A suffix array over the
surroundings brings equal strings together and tells the smallest id of each.

Defined cases: NULL and short texts stay as they are; documents with a NULL id come
after all others; rows with the same id never shorten each other; cuts inside a
character are possible where only some of its bytes repeat.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sudsflow.llm.shards import MESSAGES, Message, answered, ask, in_order, in_shards, outgoing, split_by_bucket, with_replies
from sudsflow.llm.suffix_groups import suffix_array
from sudsflow.llm.textbytes import mixed, prefix_hashes, slices, span_hashes, text_buffer

ANCHOR = 36
#: Symbols of one suffix array and bytes hashed at once: both small enough for the processor's cache.
ARRAY_SYMBOLS = 30_000
SLICE_BYTES = 1 << 15
NO_ID = np.iinfo(np.int64).max


@dataclass
class Runs:
    """Runs of neighbouring strings with the same anchor, by position in the shard's text."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def only(self, chosen: np.ndarray) -> Runs:
        return Runs(self.first[chosen], self.last[chosen], self.anchor[chosen], self.key[chosen], self.content[chosen])


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each value and the ``width - 1`` after it."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :]) if covered < width else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """All strings of a shard's texts in runs by anchor."""
    found = []
    for a, b in slices(offsets, SLICE_BYTES):
        start, end = int(offsets[a]), int(offsets[b])
        if end - start < length:
            continue
        part = data[start:end]
        sums = prefix_hashes(part)
        places = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(sums, slice(0, len(places)), slice(ANCHOR, None))
        tagged = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        anchor = (_smallest_ahead(tagged, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Strings that start near the end of a text would reach into the next one.
        whole = np.ones(len(anchor), bool)
        for cut in offsets[a + 1 : b] - start:
            whole[max(0, cut - length + 1) : cut] = False
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        first, last = first[whole[first]], last[whole[first]]
        at = anchor[first]
        content = span_hashes(sums, first, last + length) ^ mixed((at - first).astype(np.uint64) * np.uint64(1000) + (last - first).astype(np.uint64) + np.uint64(1))
        found.append((first + start, last + start, at + start, hashes[at], content))
    if not found:
        return Runs(*(np.empty(0, np.int64) for _ in range(3)), *(np.empty(0, np.uint64) for _ in range(2)))
    return Runs(*map(np.concatenate, zip(*found)))


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _text(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["text"].cast(pa.large_binary()).combine_chunks()
    return text_buffer(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)


def _shared_anchors(messages: list[Message]) -> list[Message]:
    """For each anchor asked for: whether another shard, or the same one, has it again."""
    keys = np.concatenate([m["anchor"] for m in messages])
    again = np.concatenate([np.unpackbits(m["again"], count=len(m["anchor"])) for m in messages]).astype(bool)
    kinds, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = times > 1
    shared[place[again]] = True
    return [{"shared": np.packbits(part)} for part in np.split(shared[place], np.cumsum([len(m["anchor"]) for m in messages])[:-1])]


def _inside(sizes: np.ndarray) -> np.ndarray:
    """Positions from 0 within each of the runs of these sizes, one run after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _equal_strings(text: np.ndarray, starts: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Number the strings of ``width`` symbols that start in the first ``windows`` places from each start; equal ones alike."""
    wanted = np.repeat(starts, windows) + _inside(windows)
    number = np.full(len(text), -1)
    number[wanted] = np.arange(len(wanted))
    order = suffix_array(text)
    order = order[number[order] >= 0]
    differs = np.zeros(len(order), bool)
    differs[:1] = True
    for ahead in range(width):
        column = text[order + ahead]
        differs[1:] |= column[1:] != column[:-1]
    classes = np.empty(len(order), np.int64)
    classes[number[order]] = np.cumsum(differs) - 1
    return classes


def _also_elsewhere(kind: np.ndarray, around: np.ndarray, begins: np.ndarray, size: int, has: np.ndarray) -> np.ndarray:
    """Which rows have ``size`` bytes at ``begins`` that another row of the same kind has too."""
    rows = np.flatnonzero(has)
    near = kind[rows].astype(np.uint64)
    for step in range(size):
        near = mixed(near * np.uint64(256) + around[begins[rows] + step])
    _, place, times = np.unique(near, return_inverse=True, return_counts=True)
    found = np.zeros(len(kind), bool)
    found[rows[times[place] > 1]] = True
    return found


def _smallest_ids(messages: list[Message], length: int) -> list[Message]:
    """For each run asked for: the smallest id that has each of its strings.

    Runs whose anchor has the same surroundings everywhere need no comparison.
    """
    joined = {name: np.concatenate([m[name] for m in messages]) for name in messages[0]}
    content, row_of = np.unique(joined["content"], return_inverse=True)
    example = np.empty(len(content), np.int64)
    example[row_of] = np.arange(len(row_of))
    smallest = np.full(len(content), NO_ID)
    np.minimum.at(smallest, row_of, joined["doc"])
    _, kind = np.unique(joined["anchor"][example], return_inverse=True)
    beside = length - ANCHOR
    windows = joined["windows"][example].astype(np.int64)
    left = joined["left"][example].astype(np.int64)
    lengths = windows + beside - 1
    around = joined["around"]
    begins = np.cumsum(joined["windows"].astype(np.int64) + beside - 1)[example] - lengths

    answers = np.repeat(smallest, windows)
    answer_at = np.cumsum(windows) - windows
    # A string holds at least half of its bytes beside the anchor on one side. Where no
    # other row has that half, the strings that hold it are the row's own.
    half = (beside + 1) // 2
    before = _also_elsewhere(kind, around, begins + left - half, half, left >= half)
    after = _also_elsewhere(kind, around, begins + left, half, lengths - left >= half)
    open_rows = np.flatnonzero(before | after)
    open_rows = open_rows[np.argsort(kind[open_rows], kind="stable")]
    skipped = np.where(before, 0, np.maximum(left - beside + half, 0))
    compared = np.where(after, windows, np.minimum(windows, left - half + 1)) - skipped
    begins, left, lengths = begins + skipped, left - skipped, compared + beside - 1
    while len(open_rows):
        size = np.cumsum(lengths[open_rows] + 1)
        count = max(1, int(np.searchsorted(size, ARRAY_SYMBOLS)))
        count = int(np.searchsorted(kind[open_rows], kind[open_rows[count - 1]], side="right"))
        batch, open_rows = open_rows[:count], open_rows[count:]
        sizes = lengths[batch] + 1
        inside, anchor_at = _inside(sizes), np.repeat(left[batch], sizes)
        source = np.repeat(begins[batch], sizes) + inside - (inside > anchor_at)
        text = np.where(inside == anchor_at, 256 + np.repeat(kind[batch], sizes), around[np.minimum(source, len(around) - 1)])
        classes = _equal_strings(text, np.cumsum(sizes) - sizes, compared[batch], beside + 1)
        least = np.full(classes.max() + 1, NO_ID)
        np.minimum.at(least, classes, np.repeat(smallest[batch], compared[batch]))
        answers[np.repeat((answer_at + skipped)[batch], compared[batch]) + _inside(compared[batch])] = least[classes]

    replies = []
    for rows in np.split(row_of, np.cumsum([len(m["content"]) for m in messages])[:-1]):
        sizes = windows[rows]
        ids = answers[np.repeat(answer_at[rows], sizes) + _inside(sizes)]
        new = np.ones(len(ids), bool)
        new[1:] = ids[1:] != ids[:-1]
        new[np.cumsum(sizes) - sizes] = True
        at = np.flatnonzero(new)
        replies.append({"content": content[rows], "windows": sizes.astype(np.uint8), "times": np.diff(np.append(at, len(ids))).astype(np.uint8), "doc": ids[at]})
    return replies


def _repeated_runs(runs: Runs, replies: dict[int, Message], count: int) -> np.ndarray:
    """Which runs have an anchor that occurs more than once in the corpus."""
    keys, place = np.unique(runs.key, return_inverse=True)
    order, cuts = split_by_bucket(keys, count)
    shared = np.zeros(len(keys), bool)
    for bucket, reply in replies.items():
        rows = order[cuts[bucket] : cuts[bucket + 1]]
        shared[rows] = np.unpackbits(reply["shared"], count=len(rows))
    return shared[place]


def repeated_bytes(documents: DataFrame, doc_id: str, text: str, length: int, schema: str, finish) -> DataFrame:
    """Hand each shard with the mask of its repeated bytes to ``finish``, which makes the result."""
    if not ANCHOR < length <= 255:
        raise ValueError(f"length must be from {ANCHOR + 1} to 255")
    shards, count = in_shards(documents, doc_id, text, *(c for c in documents.columns if c not in (doc_id, text, "shard")))

    def anchors(table: pa.Table) -> dict[int, Message]:
        keys, times = np.unique(anchor_runs(*_text(in_order(table)), length).key, return_counts=True)
        order, cuts = split_by_bucket(keys, count)
        return {b: {"anchor": keys[rows].astype(np.uint32), "again": np.packbits(times[rows] > 1)} for b in range(count) if len(rows := order[cuts[b] : cuts[b + 1]])}

    def surroundings(table: pa.Table, replies: dict[int, Message]) -> pa.Table:
        table = in_order(table)
        data, offsets = _text(table)
        runs = anchor_runs(data, offsets, length)
        runs = runs.only(_repeated_runs(runs, replies, count))
        owner = _ids(table)[np.searchsorted(offsets, runs.first, side="right") - 1]
        order = np.lexsort((owner, runs.content))
        content = runs.content[order]
        order = order[np.append(True, content[1:] != content[:-1])] if len(order) else order
        runs, owner = runs.only(order), owner[order]
        bucket, cuts = split_by_bucket(runs.key, count)
        messages = {}
        for b in range(count):
            chosen = bucket[cuts[b] : cuts[b + 1]]
            if not len(chosen):
                continue
            part = runs.only(chosen)
            sizes = part.last - part.first + length - ANCHOR
            inside = _inside(sizes)
            around = data[np.repeat(part.first, sizes) + inside + ANCHOR * (inside >= np.repeat(part.anchor - part.first, sizes))]
            messages[b] = {"anchor": part.key.astype(np.uint32), "content": part.content, "doc": owner[chosen], "windows": (part.last - part.first + 1).astype(np.uint8), "left": (part.anchor - part.first).astype(np.uint8), "around": around}
        return outgoing(table, messages)

    def cut(table: pa.Table, replies: dict[int, Message]) -> pa.Table:
        table = in_order(table)
        data, offsets = _text(table)
        cover = np.zeros(len(data) + 1, np.int32)
        if replies:
            runs = anchor_runs(data, offsets, length)
            known = {name: np.concatenate([r[name] for r in replies.values()]) for name in next(iter(replies.values()))}
            order = np.argsort(known["content"])
            # A small table of leading bits spares most strings the search.
            leading = np.zeros(1 << 22, bool)
            leading[known["content"] >> np.uint64(42)] = True
            runs = runs.only(leading[runs.content >> np.uint64(42)])
            slot = np.minimum(np.searchsorted(known["content"], runs.content, sorter=order), len(order) - 1)
            slot = order[slot]
            hit = known["content"][slot] == runs.content
            runs, slot = runs.only(hit), slot[hit]
            per_string = np.repeat(known["doc"], known["times"])
            windows = known["windows"].astype(np.int64)
            begins = np.cumsum(windows) - windows
            owner = _ids(table)[np.searchsorted(offsets, runs.first, side="right") - 1]
            sizes = windows[slot]
            inside = _inside(sizes)
            earlier = per_string[np.repeat(begins[slot], sizes) + inside] < np.repeat(owner, sizes)
            starts = (np.repeat(runs.first, sizes) + inside)[earlier]
            np.add.at(cover, starts, 1)
            np.subtract.at(cover, starts + length, 1)
            np.cumsum(cover, out=cover)
        return finish(table, data, offsets, cover[:-1] > 0)

    around = with_replies(shards, ask(shards, anchors, _shared_anchors), surroundings, MESSAGES)
    return with_replies(shards, answered(around, lambda messages: _smallest_ids(messages, length)), cut, schema)


def repeat_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of each document."""
    kind = documents.schema[doc_id].dataType.simpleString()

    def report(table: pa.Table, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            mask = gone[a:b]
            spans = int(mask[:1].sum()) + int((mask[1:] & ~mask[:-1]).sum())
            rows.append((b - a, int(mask.sum()), spans, hashlib.sha256(data[a:b][~mask].tobytes()).hexdigest()))
        n_bytes, removed, spans, kept = zip(*rows)
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(kept, pa.string())})

    return repeated_bytes(documents.select(doc_id, text), doc_id, text, length, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string", report)


def cut_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """The documents without repeated passages; all columns stay.

    A character that loses some of its bytes goes as a whole.
    """
    names = documents.columns

    def shorten(table: pa.Table, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
        texts = [None if t is None else data[a:b][~gone[a:b]].tobytes().decode("utf-8", "ignore") if gone[a:b].any() else t for t, a, b in zip(table["text"].to_pylist(), offsets[:-1], offsets[1:])]
        columns = {doc_id: table["doc_id"], text: pa.array(texts, table["text"].type)}
        return pa.table({n: columns[n] if n in columns else table[n] for n in names})

    return repeated_bytes(documents, doc_id, text, length, documents.schema, shorten)
