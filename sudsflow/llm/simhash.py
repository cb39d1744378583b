"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the
text's shingles. Two fingerprints link if they differ in at most three bits.

Candidates come from the perfect Golay code, in which every 23-bit word lies within
three bits of exactly one of 4,096 codewords. The fingerprint is cut into four
segments of 16 bits: with three errors at most, one segment is free of errors. The
other 48 bits make two halves, one of which has one error at most; the codewords of
the half and of its neighbours then meet. Segment and codeword together form a key.
Fingerprints that share a key are compared bit by bit, so nothing is lost or added.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.operators.graph import connected_components

WORD_BITS = 23
#: Generator polynomial of the binary Golay code.
GENERATOR = 0b101011100011
LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of hashes: bits that over half of them have; 0 for an empty run."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    result = np.zeros(n, np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return result
    # Eight counters fit a word as long as each stays below 256, so runs are summed in pieces.
    pieces = -(-lengths[filled] // 255)
    owner = np.repeat(np.arange(len(filled)), pieces)
    starts = offsets[filled][owner] + 255 * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first_piece = np.cumsum(pieces) - pieces
    bits = np.zeros(len(filled), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece, axis=0)
        for lane in range(8):
            bits |= (2 * counts[:, lane] > lengths[filled]).astype(np.uint64) << np.uint64(8 * lane + shift)
    result[filled] = bits
    return result


def text_fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """SimHash of each text over its lower-cased word shingles; no words give 0."""
    hashes: list[int] = []
    offsets = [0]
    digest = functools.partial(xxhash.xxh64_intdigest, seed=42)
    result = []
    for text in texts:
        words = (text or b"").lower().split()
        joined = b" ".join(words)
        if len(words) > shingle_words:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.append(0, ends[:-1] + 1).tolist()
            hashes += [digest(joined[a:b]) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
        elif words:
            hashes.append(digest(joined))
        offsets.append(len(hashes))
        if len(hashes) > 200_000:
            result.append(majority_bits(np.array(hashes, np.uint64), np.array(offsets)))
            hashes, offsets = [], [0]
    result.append(majority_bits(np.array(hashes, np.uint64), np.array(offsets)))
    return np.concatenate(result)


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [text_fingerprints(texts[i : i + 500].to_pylist(), shingle_words) for i in range(0, len(texts), 500)]
            bits = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(doc_id, text).mapInArrow(scan, f"doc_id {id_type}, fingerprint long")


@functools.cache
def golay_decoder() -> np.ndarray:
    """Index of the codeword within three bits of each 23-bit word."""
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << shift)])
    single = 1 << np.arange(WORD_BITS)
    errors = [np.zeros(1, np.int64), single]
    for _ in range(2):
        errors.append(np.unique(errors[-1][:, None] ^ single))
    patterns = np.unique(np.concatenate(errors))
    patterns = patterns[[int(p).bit_count() <= 3 for p in patterns]]
    table = np.zeros(1 << WORD_BITS, np.int16)
    for pattern in patterns:
        table[codewords ^ pattern] = np.arange(len(codewords))
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints and, for each key, the position of its fingerprint.

    Of two words that differ in one bit, one has an even number of ones. Only such
    words also take the codewords of their neighbours; the other word is among them.
    """
    table = golay_decoder()
    keys, owners = [], []
    everyone = np.arange(len(prints))
    for segment in range(4):
        shift = np.uint64(16 * segment)
        exact = ((prints >> shift) & np.uint64(0xFFFF)).astype(np.int64)
        below = prints & ((np.uint64(1) << shift) - np.uint64(1))
        above = (prints >> shift >> np.uint64(16)) << shift
        rest = (below | above).astype(np.int64)
        for half in range(2):
            # 24 bits, of which the last is left out: fewer errors remain, never more.
            word = (rest >> (24 * half)) & ((1 << WORD_BITS) - 1)
            prefix = (np.int64(2 * segment + half) << 28) | (exact << 12)
            even = np.flatnonzero(np.bitwise_count(word) % 2 == 0)
            near = np.column_stack([table[word[even]], *(table[word[even] ^ (1 << bit)] for bit in range(WORD_BITS))]).astype(np.int64)
            near.sort(axis=1)
            first = np.ones(near.shape, bool)
            first[:, 1:] = near[:, 1:] != near[:, :-1]
            row, column = np.nonzero(first)
            odd = np.setdiff1d(everyone, even, assume_unique=True)
            keys += [prefix[even[row]] | near[row, column], prefix[odd] | table[word[odd]]]
            owners += [even[row], odd]
    return np.concatenate(keys), np.concatenate(owners)


def _group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key as all their close pairs would.

    Each fingerprint is compared with those not yet reached, which soon are few in a
    dense group; only one link for each newly reached fingerprint is returned.
    """
    links = []
    left = prints.view(np.uint64)
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            links += [(at, other) for other in left[near]]
            front += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``src``, ``dst`` that connect all fingerprints within ``max_bits`` (3 at most) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find differences of 0 to 3 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(prints), 20_000):
                part = prints[start : start + 20_000]
                keys, owners = golay_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners])], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy()])
            ready = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if not ready:
                continue
            starts = np.flatnonzero(np.append(True, keys[1:ready] != keys[: ready - 1]))
            ends = np.append(starts[1:], ready)
            pairs = starts[ends - starts == 2]
            close = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_bits
            found = np.column_stack([prints[pairs], prints[pairs + 1]])[close]
            more = [x for a, b in zip(starts, ends) if b - a > 2 for x in _group_links(prints[a:b], max_bits)]
            found = np.unique(np.concatenate([found, np.array(more, np.uint64).reshape(-1, 2).view(np.int64)]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])
            keys, prints = keys[ready:], prints[ready:]

    keyed = distinct.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "src long, dst long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if len(b))
    yield None


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words have fingerprint 0 and link like any other; NULL ids never name a group
    unless it has no other. Repeated rows are each reported.
    """
    prints = fingerprints(documents, doc_id, text, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(distinct.select(F.col("fingerprint").alias("node")), fingerprint_links(distinct, max_bits))
    grouped = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
