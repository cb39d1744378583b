"""Toxicity scores from the words and pairs of words that toxic and ordinary texts use unequally often.

Words and pairs are counted by the number of different words they follow, as in
Kneser-Ney smoothing, so copies of a text add nothing. There is no full language model:
a discount takes from each class's count what chance could explain, and only expressions
whose counts still differ have a log ratio. A pair without one takes that of its last
word; a rare expression says nothing. The sum of a text's log ratios, normalised by its
length, becomes a probability by a logistic curve that is fitted on labelled texts which
the ratios were not taken from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsflow.llm.textbytes import ALPHANUMERIC, LOWER, mixed, prefix_hashes, slices, span_hashes, text_buffer, word_spans

#: Discount of a count, in units of the square root of the shared count.
DISCOUNT = 1.5
#: Pull of the curve's coefficients towards zero.
RIDGE = 1e-4
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, of its pair with the word before, and the text it is in."""
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, ALPHANUMERIC)
    words = span_hashes(prefix_hashes(data), starts, ends)
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    before = np.zeros(len(words), np.uint64)
    before[1:] = np.where(text_of[1:] == text_of[:-1], words[:-1], 0)
    return words, before, text_of


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * PAIR_FACTOR + words)


class _Lookup:
    """Positions of hashes in a sorted table, the last position for hashes that it lacks."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.likely = np.zeros(1 << 22, bool)
        self.likely[(keys & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), len(self.keys))
        near = np.flatnonzero(self.likely[(hashes & np.uint64((1 << 22) - 1)).astype(np.int64)])
        if len(near) and len(self.keys):
            slot = np.minimum(np.searchsorted(self.keys, hashes[near]), len(self.keys) - 1)
            found[near] = np.where(self.keys[slot] == hashes[near], slot, len(self.keys))
        return found


@dataclass
class ToxicityModel:
    """Log ratio of both classes' discounted counts for words and pairs, and the curve's coefficients.

    Expressions whose counts do not differ beyond chance are not stored.
    """

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    curve: np.ndarray

    def features(self, column: pa.Array, lookups: tuple[_Lookup, _Lookup]) -> np.ndarray:
        """For each text: 1, the mean log ratio of its words, and their sum by the root of their number."""
        data, offsets = text_buffer(column)
        total, length = np.zeros(len(column)), np.zeros(len(column))
        for first, last in slices(offsets):
            words, before, text_of = _words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            pair = lookups[1](_pair(before, words))
            ratio = np.where(pair < len(self.pairs), self.pair_ratio[pair], self.word_ratio[lookups[0](words)])
            total[first:last] += np.bincount(text_of, ratio, last - first)
            length[first:last] += np.bincount(text_of, minlength=last - first)
        length = np.maximum(length, 1)
        return np.column_stack([np.ones(len(total)), total / length, total / np.sqrt(length)])

    def lookups(self) -> tuple[_Lookup, _Lookup]:
        return _Lookup(self.words), _Lookup(self.pairs)


def _triples(sample: DataFrame) -> DataFrame:
    """Distinct runs of three words in each class; zeros stand before the first word of a text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(batch.column(1))
            for first, last in slices(offsets):
                words, before, text_of = _words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                earlier = np.where(before == 0, 0, np.append(np.zeros(1, np.uint64), before)[: len(before)])
                yield pa.RecordBatch.from_arrays([pa.array(toxic[first:last][text_of]), *(pa.array(x.view(np.int64)) for x in (earlier, before, words))], ["toxic", "earlier", "before", "word"])

    return sample.select("toxic", "text").mapInArrow(scan, "toxic int, earlier long, before long, word long").distinct()


def _log_ratios(counts: DataFrame, keys: list[str]) -> pd.DataFrame:
    """Expressions whose discounted counts differ between the classes, with their log ratio."""
    toxic, ordinary = (F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)) for c in (1, 0))
    sizes = counts.agg(toxic.alias("toxic"), ordinary.alias("ordinary")).first()
    both = counts.groupBy(*keys).agg(toxic.alias("a"), (ordinary * F.lit(sizes["toxic"] / sizes["ordinary"])).alias("b"))
    both = both.withColumn("shared", (F.col("a") + F.col("b")) / 2).withColumn("apart", F.abs(F.col("a") - F.col("b")) / 2 - DISCOUNT * F.sqrt("shared"))
    ratio = F.signum(F.col("a") - F.col("b")) * F.log((F.col("shared") + F.col("apart")) / (F.col("shared") - F.col("apart")))
    return both.where("apart > 0").select(*keys, ratio.alias("ratio")).toPandas()


def _sorted_table(keys: np.ndarray, ratio: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], np.append(ratio.to_numpy(float)[order], 0.0)


def _fitted_curve(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly drawn to zero."""
    curve = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        slope = features.T @ (weight * (toxic - chance)) - RIDGE * curve
        bend = (features * (weight * chance * (1 - chance))[:, None]).T @ features + RIDGE * np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return curve


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", max_per_class: int = 6000) -> ToxicityModel | float:
    """Learn from at most ``max_per_class`` labelled documents of each class.

    Both classes give equally many, so that a word unknown to both speaks for neither:
    the documents first in the order of their hashed ids. Two thirds give
    the log ratios, the others the curve. Labels other than 0 and 1 are ignored.
    Where a class has no documents, the result is the share of toxic labels.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(toxic).cast("int").alias("toxic")).where("_id is not null")
    totals = dict(known.groupBy("toxic").count().collect())
    size = min(max_per_class, totals.get(0, 0), totals.get(1, 0))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("_id"), "_id")
    chosen = known.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size)
    sample = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id").where("text is not null").checkpoint()
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    seen = sample.where("_rank % 3 <> 0")
    if seen.select("toxic").distinct().count() < 2:
        return float(share)

    pairs = _triples(seen).groupBy("toxic", "before", "word").agg(F.count("*").alias("n")).checkpoint()
    words = _log_ratios(pairs.groupBy("toxic", "word").agg(F.count("*").alias("n")), ["word"])
    expressions = _log_ratios(pairs, ["before", "word"])
    pair_keys = _pair(*(expressions[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word")))
    model = ToxicityModel(*_sorted_table(words["word"].to_numpy(np.int64).view(np.uint64), words["ratio"]), *_sorted_table(pair_keys, expressions["ratio"]), np.zeros(3))

    unseen = sample.where("_rank % 3 = 0").select("toxic", toxicity_features(F.col("text"), model).alias("x")).select("toxic", "x.*").toPandas()
    target = unseen["toxic"].to_numpy(float)
    have = np.bincount(unseen["toxic"], minlength=2)
    weight = np.where(target == 1, share / max(1, have[1]), (1 - share) / max(1, have[0])) * len(target)
    model.curve = _fitted_curve(unseen[["one", "mean", "root"]].to_numpy(), target, weight)
    return model


def toxicity_features(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("struct<one: double, mean: double, root: double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lookups = model.lookups()
        for texts in batches:
            yield pd.DataFrame(model.features(pa.array(texts, pa.large_string()), lookups), columns=["one", "mean", "root"])

    return features(text)


def toxicity_score(text: Column, model: ToxicityModel | float) -> Column:
    """Probability that a text is toxic; NULL and wordless texts get that of an undecided text."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookups = model.lookups()
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.features(pa.array(texts, pa.large_string()), lookups) @ model.curve, -30, 30))))

    return score(text)
