"""Find and cut passages of benchmark items in a corpus.

Words are runs of letters, digits and characters beyond ASCII, lower-cased. A phrase
is a window of ten consecutive words of an item; an item with fewer words is one
phrase. Each task indexes its share of the corpus with an FM-index and searches all
phrases in it. The corpus is read once and never shuffled, unless the benchmark is too
large to be sent at once: then each block of it is searched in all original texts.

Defined cases: NULL and wordless texts have no hits; NULL or wordless items have no
phrases; an item without an id still marks words but is not listed; repeated rows are
each reported; other columns of the tables are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.llm.fmindex import FmIndex
from sudsflow.llm.numbering import numbered_rows
from sudsflow.llm.textbytes import ALPHANUMERIC, LOWER, hashed_words, prefix_hashes, slices, span_hashes, text_buffer, word_spans

#: Words of one index; with this many, an index takes some tens of MB.
INDEX_WORDS = 200_000
#: Text searched at once; a task's memory follows from it and not from the size of Arrow batches.
PIECE_BYTES = 4 << 20
#: Benchmark text sent to the tasks at once; longer benchmarks take one search for each such block.
BLOCK_BYTES = 16 << 20


@dataclass
class Phrases:
    """Search phrases of a block of items, as symbols of the block's own vocabulary."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    item_start: np.ndarray
    item_of: np.ndarray
    item_ids: list[str | None]


def build_phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """Distinct phrases of the items and, for each phrase, the items that hold it."""
    words = hashed_words([text or "" for _, text in items], ALPHANUMERIC)
    vocabulary = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]))
    rows, owners = [], []
    for owner, hashes in enumerate(words):
        ids = np.searchsorted(vocabulary, hashes) + 1
        if 0 < len(ids) < window:
            ids = np.concatenate([np.zeros(window - len(ids), ids.dtype), ids])
        if len(ids):
            rows.append(np.lib.stride_tricks.sliding_window_view(ids, window))
            owners.append(np.full(len(rows[-1]), owner))
    table = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
    pairs = np.unique(np.column_stack([table, np.concatenate(owners)]), axis=0) if rows else np.zeros((0, window + 1), np.int64)
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:, :-1] != pairs[:-1, :-1]).any(axis=1)
    symbols = pairs[new, :-1]
    item_start = np.append(np.flatnonzero(new), len(pairs))
    return Phrases(vocabulary, symbols, (symbols > 0).sum(axis=1), item_start, pairs[:, -1], [i for i, _ in items])


class _Shard:
    """Known words of many texts, with where each stands."""

    def __init__(self):
        self.symbols, self.words, self.size = [], [], 0

    def add(self, symbols: np.ndarray, words: np.ndarray) -> None:
        self.symbols.append(symbols)
        self.words.append(words)
        self.size += len(symbols)


def _known_runs(ids: np.ndarray, text_of: np.ndarray, shortest: int) -> np.ndarray:
    """Words in runs of vocabulary words that are long enough for the shortest phrase."""
    known = np.flatnonzero(ids)
    if not len(known):
        return known
    breaks = np.ones(len(known), bool)
    breaks[1:] = (np.diff(known) > 1) | (text_of[known[1:]] != text_of[known[:-1]])
    starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(starts, len(known)))
    return known[np.repeat(lengths >= shortest, lengths)]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows of the intervals, and the interval each belongs to."""
    lengths = high - low
    owner = np.repeat(np.arange(len(low)), lengths)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + low[owner], owner


def _pieces(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``PIECE_BYTES`` of text in column ``at``."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(at))
        for first, last in slices(offsets, PIECE_BYTES):
            yield batch.slice(first, last - first)


def find_hits(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Words per text, and hits of each index as (text, first byte, end byte, phrase) arrays of words."""
    data, offsets = text_buffer(column)
    n_words = np.zeros(len(column), np.int64)
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 0
    quick = np.zeros(1 << 16, bool)
    quick[(phrases.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    shard, found = _Shard(), []
    for first, last in slices(offsets):
        part = LOWER[data[offsets[first] : offsets[last]]]
        own = offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(part, own, ALPHANUMERIC)
        text_of = np.searchsorted(own, starts, side="right") - 1 + first
        n_words += np.bincount(text_of, minlength=len(column))
        if not shortest or not len(starts):
            continue
        hashes = span_hashes(prefix_hashes(part), starts, ends)
        ids = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(quick[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(phrases.vocabulary, hashes[likely]), len(phrases.vocabulary) - 1)
        ids[likely] = np.where(phrases.vocabulary[slot] == hashes[likely], slot + 1, 0)
        kept = _known_runs(ids, text_of, shortest)
        if len(kept):
            gap = np.ones(len(kept), bool)
            gap[1:] = (np.diff(kept) > 1) | (text_of[kept[1:]] != text_of[kept[:-1]])
            at = np.arange(len(kept)) + np.cumsum(gap)
            symbols = np.full(at[-1] + 1, len(phrases.vocabulary) + 1)
            words = np.zeros((at[-1] + 1, 3), np.int64)
            symbols[at] = ids[kept]
            words[at] = np.column_stack([text_of[kept], starts[kept] + offsets[first], ends[kept] + offsets[first]])
            shard.add(symbols, words)
        if shard.size >= INDEX_WORDS:
            found.append(_search(shard, phrases))
            shard = _Shard()
    if shard.size:
        found.append(_search(shard, phrases))
    return n_words, found


def _search(shard: _Shard, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words hit in this shard (one row each: text, start, end) and the (text, phrase) pairs found."""
    words = np.concatenate(shard.words)
    index = FmIndex(np.concatenate(shard.symbols))
    low, high = index.search(phrases.symbols, phrases.lengths)
    rows, phrase = _spread(low, high)
    at = index.locate(rows)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[phrase], -1)
    pairs = np.unique(np.column_stack([words[at, 0], phrase]), axis=0) if len(at) else np.zeros((0, 2), np.int64)
    return words[np.cumsum(cover[:-1]) > 0], pairs


def _merged_spans(hits: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Removal spans (text, start, end): neighbouring hit words join when no other word stands between."""
    if not len(hits):
        return hits
    inside = np.concatenate([[0], np.cumsum(ALPHANUMERIC[data])])
    apart = np.ones(len(hits), bool)
    apart[1:] = (hits[1:, 0] != hits[:-1, 0]) | (inside[hits[1:, 1]] != inside[hits[:-1, 2]])
    starts = np.flatnonzero(apart)
    ends = np.append(starts[1:], len(hits)) - 1
    return np.column_stack([hits[starts, 0], hits[starts, 1], hits[ends, 2]])


def _items_by_text(pairs: np.ndarray, phrases: Phrases, n: int) -> list[list[str]]:
    rows, owner = _spread(phrases.item_start[pairs[:, 1]], phrases.item_start[pairs[:, 1] + 1])
    found: list[list[str]] = [[] for _ in range(n)]
    if len(rows):
        for text, item in np.unique(np.column_stack([pairs[owner, 0], phrases.item_of[rows]]), axis=0):
            if phrases.item_ids[item] is not None:
                found[text].append(phrases.item_ids[item])
    return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in runs of about ``BLOCK_BYTES``; one empty run if there are none."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def _all_phrases(spark: SparkSession, benchmark: DataFrame, item_id: str, text: str, window: int) -> list[Broadcast]:
    return [spark.sparkContext.broadcast(build_phrases(block, window)) for block in _blocks(benchmark, item_id, text)]


def _all_hits(found: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    return np.concatenate([h for h, _ in found]) if found else np.zeros((0, 3), np.int64)


def _block_hits(rows: DataFrame, key: str, text: str, shared: Broadcast) -> DataFrame:
    """``key``, ``n_words``, ``hit_words`` (first bytes of words inside a phrase) and ``items`` of each row."""
    key_type = rows.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, 1):
            n_words, found = find_hits(batch.column(1), shared.value)
            hits = _all_hits(found)
            pairs = np.concatenate([p for _, p in found]) if found else np.zeros((0, 2), np.int64)
            hit_words = [x[:, 1] for x in np.split(hits, np.searchsorted(hits[:, 0], np.arange(1, len(n_words))))] if len(n_words) else []
            base = text_buffer(batch.column(1))[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array([w - b for w, b in zip(hit_words, base)], pa.list_(pa.int64())), pa.array(_items_by_text(pairs, shared.value, len(n_words)), pa.list_(pa.string()))],
                ["key", "n_words", "hit_words", "items"],
            )

    return rows.select(key, text).mapInArrow(scan, f"key {key_type}, n_words long, hit_words array<long>, items array<string>")


def _united_hits(rows: DataFrame, key: str, text: str, phrases: list[Broadcast]) -> DataFrame:
    """Hits of all blocks for each row, whose ``key`` must be unique; every block sees the whole text."""
    found = functools.reduce(DataFrame.unionByName, [_block_hits(rows, key, text, shared) for shared in phrases])
    united = found.groupBy("key").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hit_words")).alias("hit_words"), F.flatten(F.collect_list("items")).alias("items"))
    return united.withColumn("hit_words", F.array_sort(F.array_distinct("hit_words")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a phrase) and ``items`` found.

    A benchmark larger than one block is searched block by block, and the hits of each
    row are united.
    """
    phrases = _all_phrases(documents.sparkSession, benchmark, item_id, text, window)
    if len(phrases) == 1:
        hits = _block_hits(documents, doc_id, text, phrases[0]).withColumnRenamed("key", "doc_id")
    else:
        rows = numbered_rows(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "key")
        hits = rows.select("key", "doc_id").join(_united_hits(rows, "key", "text", phrases), "key")
    return hits.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.array_distinct("items").alias("items"))


def _without_hits(column: pa.Array, hits: np.ndarray) -> pa.Array:
    """The texts without the hit words, given as sorted (text, first byte, end byte), and what joins them."""
    data, offsets = text_buffer(column)
    keep: dict[int, list[bytes]] = {}
    done = offsets.copy()
    for doc, start, end in _merged_spans(hits, data):
        keep.setdefault(doc, []).append(data[done[doc] : start].tobytes())
        done[doc] = end
    texts = column.to_pylist()
    for doc, parts in keep.items():
        texts[doc] = b"".join([*parts, data[done[doc] : offsets[doc + 1]].tobytes()]).decode()
    return pa.array(texts, column.type)


def _located(column: pa.Array, hit_words: pa.Array) -> np.ndarray:
    """Hit words as (text, first byte, end byte), from their first bytes in each text."""
    data, offsets = text_buffer(column)
    starts = [np.array(words or [], np.int64) for words in hit_words.to_pylist()]
    text_of = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
    first = np.concatenate([*starts, np.empty(0, np.int64)]) + offsets[text_of]
    gaps = np.append(np.flatnonzero(~ALPHANUMERIC[data]), len(data))
    return np.column_stack([text_of, first, np.minimum(gaps[np.searchsorted(gaps, first)], offsets[text_of + 1])])


def cut_benchmark_text(documents: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """The documents without the passages that benchmark phrases cover; all columns stay.

    Texts without hits are unchanged. A text that consists of hits only becomes empty.
    All phrases are searched in the original texts, which are then cut once.
    """
    phrases = _all_phrases(documents.sparkSession, benchmark, item_id, text, window)
    at = documents.columns.index(text)
    if len(phrases) == 1:
        shared = phrases[0]

        def search_and_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _pieces(batches, at):
                hits = _all_hits(find_hits(batch.column(at), shared.value)[1])
                yield batch.set_column(at, batch.schema.field(at), _without_hits(batch.column(at), hits)) if len(hits) else batch

        return documents.mapInArrow(search_and_cut, documents.schema)

    rows = numbered_rows(documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document")), "key")
    texts = rows.select("key", F.col("document").getField(text).alias("text"))
    hits = _united_hits(texts, "key", "text", phrases).where(F.size("hit_words") > 0).select("key", "hit_words")
    last = len(documents.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, at):
            hits = _located(batch.column(at), batch.column(last))
            batch = batch.select(range(last))
            yield batch.set_column(at, batch.schema.field(at), _without_hits(batch.column(at), hits)) if len(hits) else batch

    return rows.join(hits, "key", "left").select("document.*", "hit_words").mapInArrow(cut, documents.schema)
