"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place; a text is the sum of its trigrams, and so
is the prototype of a language. A text gets the language whose prototype has the
greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsflow.llm.memory import give_back_memory

DIMENSIONS = 1024
#: Letters are dealt to this many symbols; 0 stands for everything between words.
SYMBOLS = 64
UNDETERMINED = "und"
#: Trigram vectors that a task keeps, 4 KB each; others are made each time.
KEPT_VECTORS = 8192
#: Steps between 0 and 1 in which scores are counted for the least scores.
SCORE_STEPS = 10_000

_ASCII = np.zeros(128, np.int64)
_ASCII[ord("a") : ord("z") + 1] = np.arange(1, 27)
_ASCII[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the distinct letter trigrams of a text and their counts; none without letters."""
    text = (text or "").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    symbols = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], 27 + codes % (SYMBOLS - 27))
    if codes.max(initial=0) >= 128:
        beyond = np.unique(codes[codes >= 128])
        other = beyond[[not chr(c).isalpha() for c in beyond]]
        symbols[np.isin(codes, other)] = 0
    if not symbols.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))]
    counts = np.bincount(symbols[:-2] * SYMBOLS**2 + symbols[1:-1] * SYMBOLS + symbols[2:], minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found]


class TrigramVectors:
    """Vectors of trigrams, of which the first ``kept`` that are met stay in memory."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 4, kept: int = KEPT_VECTORS):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
        self.places = [np.roll(letters, place, axis=1) for place in (2, 1, 0)]
        self.slot = np.full(SYMBOLS**3, -1)
        self.known, self.rows = 0, np.empty((kept, dimensions), np.float32)

    def bound(self, codes: np.ndarray) -> np.ndarray:
        """Products of the letters' vectors."""
        first, second, third = self.places
        return first[codes // SYMBOLS**2] * second[codes // SYMBOLS % SYMBOLS] * third[codes % SYMBOLS]

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the trigrams' vectors, each as often as it occurs."""
        new = codes[self.slot[codes] < 0][: len(self.rows) - self.known]
        if len(new):
            self.rows[self.known : self.known + len(new)] = self.bound(new)
            self.slot[new] = np.arange(self.known, self.known + len(new))
            self.known += len(new)
        kept = self.slot[codes] >= 0
        total = counts[kept].astype(np.float32) @ self.rows[self.slot[codes[kept]]]
        others, times = codes[~kept], counts[~kept].astype(np.float32)
        for start in range(0, len(others), 1024):
            total += times[start : start + 1024] @ self.bound(others[start : start + 1024]).astype(np.float32)
        return total


def language_profiles(documents: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vector of each language, from the trigram counts of all its documents.

    Rows without text or language are ignored. What reaches the driver is one count for
    each language and trigram of the fixed alphabet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, counts = trigram_counts(value.as_py())
                totals.setdefault(language, np.zeros(SYMBOLS**3, np.int64))[codes] += counts
        for language, counts in totals.items():
            codes = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes), pa.array(counts[codes])], ["lang", "trigram", "n"])

    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), text)
    counted = labelled.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    vectors = TrigramVectors()
    table = counted.toPandas()
    return {language: vectors.bundle(rows["trigram"].to_numpy(), rows["n"].to_numpy()) for language, rows in table.groupby("lang")}


def predicted_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with the winning prototype (0 at least).

    Texts that are NULL or have no letter are ``und`` with score 0, as is every text
    when no language was learned. Ties go to the language first in the alphabet.
    """
    names = sorted(profiles)
    prototypes = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names], np.float32)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TrigramVectors()
        for texts in batches:
            found = []
            for value in texts:
                codes, counts = trigram_counts(value)
                if not len(codes) or not names:
                    found.append((UNDETERMINED, 0.0))
                    continue
                vector = vectors.bundle(codes, counts)
                cosines = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                best = int(cosines.argmax())
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(found, columns=["lang", "score"])
        give_back_memory()

    return predict(text)


def least_scores(documents: DataFrame, found: str, text: str = "text", lang: str = "lang") -> list[float]:
    """Least score that a text in a known language reaches, by the number of binary digits of its length.

    It is a third of the score that 99 of 100 labelled texts of that length exceed, among those
    whose language is recognised, so that odd but readable texts stay. Most letters at random
    are below it, except at the shortest lengths, where scores say little. Lengths without labelled texts take the
    value of the next shorter one. ``found`` is the column that holds the :func:`predicted_language` of each text.
    All labelled texts count, by their scores in steps of 1 / ``SCORE_STEPS``, so no group grows with the corpus.
    """
    recognised = documents.where(F.col(text).isNotNull() & (F.col(found)["lang"] == F.col(lang).cast("string")))
    step = F.floor(F.col(found)["score"] * SCORE_STEPS).alias("step")
    counted = recognised.groupBy(length_digits(F.col(text)).alias("digits"), step).agg(F.count("*").alias("n"))
    rows = counted.groupBy("digits").agg(F.percentile("step", 0.01, F.col("n")).alias("low")).collect()
    thirds = {r["digits"]: r["low"] / SCORE_STEPS / 3 for r in rows}
    least = [0.0]
    for digits in range(1, 33):
        least.append(thirds.get(digits, least[-1]))
    return least


def length_digits(text: Column) -> Column:
    """Binary digits of a text's length in characters; 0 for an empty text."""
    return F.ceil(F.log2(F.length(text) + F.lit(1.0))).cast("int")
