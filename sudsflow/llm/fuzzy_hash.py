"""Context-triggered piecewise hashes: fingerprints that survive local edits.

A rolling hash over seven bytes decides where a text is cut; each piece adds one
character to the signature. An insertion changes the pieces around it and leaves the
others alone. A fingerprint holds the signatures of two block sizes, one twice the
other, so texts of similar length have at least one block size in common.

Defined cases: NULL and empty texts have the fingerprint ``3::``; two equal
fingerprints are alike to degree 1; fingerprints without a common block size, or
without a common run of seven pieces in longer signatures, to degree 0. A signature has 64
characters at most; in texts that repeat themselves so often that they are cut more often, the last
one covers the rest.
"""

from __future__ import annotations

import numpy as np

from sudsflow.llm.textbytes import prefix_hashes, span_hashes

WINDOW = 7
SMALLEST_BLOCK = 3
SIGNATURE_LENGTH = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each position; fewer at the start of the text."""
    rolled = np.zeros(len(data), np.uint32)
    values = data.astype(np.uint32) + np.uint32(1)
    for back in range(min(WINDOW, len(data))):
        rolled[back:] += values[: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 2**32))
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    return rolled ^ (rolled >> np.uint32(16))


def _signature(sums: np.ndarray, cuts: np.ndarray) -> str:
    ends = np.unique(np.append(cuts[: SIGNATURE_LENGTH - 1] + 1, len(sums) - 1))
    pieces = span_hashes(sums, np.append(0, ends[:-1]), ends)
    return ALPHABET[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """``block:signature:signature of the doubled block`` of a whole text."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return f"{SMALLEST_BLOCK}::"
    rolled = rolling_hashes(data)
    block = SMALLEST_BLOCK
    while block * SIGNATURE_LENGTH < len(data):
        block *= 2
    sums = prefix_hashes(data)
    while True:
        cuts = np.flatnonzero(rolled % np.uint32(block) == block - 1)
        if block == SMALLEST_BLOCK or len(cuts) >= SIGNATURE_LENGTH // 2:
            break
        block //= 2
    double = cuts[rolled[cuts] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(sums, cuts)}:{_signature(sums, double)}"


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, one column of the table at a time in the bits of a number."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rising, falling, distance = full, 0, len(a)
    for character in b:
        match = places.get(character, 0)
        zero = (((match & rising) + rising) ^ rising) | match | falling
        up = falling | ~(zero | rising) & full
        down = rising & zero
        distance += bool(up & top) - bool(down & top)
        up = up << 1 | 1
        rising = (down << 1 | ~(zero | up)) & full
        falling = up & zero & full
    return distance


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) >= WINDOW and not any(shorter[i : i + WINDOW] in longer for i in range(len(shorter) - WINDOW + 1)):
        return 0.0
    return 1.0 - edit_distance(a, b) / len(longer)


def likeness(one: str, other: str) -> float:
    """0 to 1: the better match of the two fingerprints' signatures at a common block size."""
    if one == other:
        return 1.0
    (block_a, first_a, second_a), (block_b, first_b, second_b) = one.split(":"), other.split(":")
    if block_a == block_b:
        return max(_alike(first_a, first_b), _alike(second_a, second_b))
    if int(block_a) == 2 * int(block_b):
        return _alike(first_a, second_b)
    if int(block_b) == 2 * int(block_a):
        return _alike(second_a, first_b)
    return 0.0
