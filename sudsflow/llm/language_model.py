"""Log-probabilities of texts from a hashed maximum-entropy language model.

The probability of a token is that of its class given the tokens before it, times that
of the token within its class. The most frequent tokens are classes of their own; all
others are classed by their last two bytes. The class comes from a softmax over weights
of the n-grams and skip-grams of classes before it, which are hashed to a table of
fixed size. Each task takes gradient steps over its part of the corpus, and the tables
are averaged by the number of tokens they saw.

Within a class, known tokens have their relative frequency. All unseen tokens of a
class together have the share that tokens seen once have in it, so each class sums
to one with a single place for the unseen.

Defined cases: NULL and empty texts consist of their end token; with nothing to learn
from, all classes are equally likely and all tokens unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsflow.llm.shards import Message, ask, in_order, in_shards, split_by_bucket, unpacked, with_replies
from sudsflow.llm.textbytes import LOWER, SPACED, prefix_hashes, slices, span_hashes, text_buffer, word_spans

END = np.uint64(1)
#: Tokens that are a class of their own, besides the end of a text.
FREQUENT = 31
ENDINGS = 32
CLASSES = 1 + FREQUENT + ENDINGS
#: Rows of the weight table to which features are hashed.
ROWS = 4096
#: Tokens of one gradient step.
STEP_TOKENS = 2048
STEP_SIZE = 0.15


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token, the class of its ending, and its text; every text has an end token."""
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, SPACED)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    endings = (data[ends - 1].astype(np.int64) * 31 + data[np.maximum(ends - 2, starts)] * 17) % ENDINGS
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    n = len(offsets) - 1
    at = np.searchsorted(text_of, np.arange(n), side="right")
    return np.insert(hashes, at, END), np.insert(endings, at, 0), np.insert(text_of, at, np.arange(n))


def _all_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_buffer(column)
    parts = []
    for first, last in slices(offsets):
        hashes, endings, text_of = _tokens(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        parts.append((hashes, endings.astype(np.int8), (text_of + first).astype(np.int32)))
    return tuple(map(np.concatenate, zip(*parts)))


def _features(classes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Table rows of each token's features: bias, three single classes before it, and the last two together."""
    before = []
    for back in (1, 2, 3):
        earlier = np.full(len(classes), CLASSES)
        same = text_of[back:] == text_of[:-back]
        earlier[back:][same] = classes[:-back][same]
        before.append(earlier)
    pair = (before[0] * 7919 + before[1] * 104729) % (ROWS - 256) + 256
    return np.column_stack([np.zeros(len(classes), np.int64), *(1 + 66 * i + earlier for i, earlier in enumerate(before)), pair])


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each row of features."""
    scores = weights[features[:, 0]]
    for column in features.T[1:]:
        scores += weights[column]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


@dataclass
class Vocabulary:
    """Token and type numbers of the training texts, and what each class holds."""

    tokens: int
    types: int
    frequent: np.ndarray
    frequent_tokens: np.ndarray
    class_tokens: np.ndarray
    unseen_share: np.ndarray

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        slot = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[slot] == hashes, slot, 1 + FREQUENT + endings)

    def first_weights(self) -> np.ndarray:
        """Weight table that gives each class its relative frequency, whatever stands before."""
        sizes = np.zeros(CLASSES)
        sizes[: len(self.frequent_tokens)] = self.frequent_tokens
        sizes[1 + FREQUENT :] = self.class_tokens
        weights = np.zeros((ROWS, CLASSES), np.float32)
        weights[0] = np.log((sizes + 0.5) / (sizes.sum() + 1))
        return weights


def _word_counts(messages: list[Message]) -> list[Message]:
    """Training count of each token asked for; the first reply also has the bucket's totals."""
    words = np.concatenate([m["word"] for m in messages])
    kinds, first, place = np.unique(words, return_index=True, return_inverse=True)
    counts = np.bincount(place, np.concatenate([m["count"] for m in messages])).astype(np.int64)
    endings = np.concatenate([m["ending"] for m in messages])[first].astype(np.int64)
    replies = [{"count": c.astype(np.uint32) if c.max(initial=0) < 2**32 else c} for c in np.split(counts[place], np.cumsum([len(m["word"]) for m in messages])[:-1])]
    top = np.argsort(-counts, kind="stable")[: FREQUENT + 1]
    totals = [np.bincount(endings, w, ENDINGS).astype(np.int64) for w in (counts, counts == 1, counts > 0)]
    replies[0] |= {"tokens": totals[0], "single": totals[1], "types": totals[2], "top": kinds[top], "top_count": counts[top], "top_ending": endings[top]}
    return replies


def _vocabulary(replies: DataFrame) -> Vocabulary:
    """Add up the buckets' totals; the driver gets a row for each ending and frequent token."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reply in map(unpacked, batch.column(0).to_pylist()):
                if "top" in reply:
                    n = len(reply["top"])
                    columns = [np.append(np.arange(ENDINGS), reply["top_ending"]), np.append(np.zeros(ENDINGS, np.int64), reply["top"].view(np.int64)), np.append(reply["tokens"], reply["top_count"])]
                    columns += [np.append(reply["single"], reply["top_count"] == 1), np.append(reply["types"], reply["top_count"] > 0)]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in columns), pa.array([False] * ENDINGS + [True] * n)], ["ending", "word", "tokens", "single", "types", "top"])

    rows = replies.select("reply").mapInArrow(totals, "ending long, word long, tokens long, single long, types long, top boolean").checkpoint()
    by_ending = rows.where("not top").groupBy("ending").agg(*(F.sum(c).alias(c) for c in ("tokens", "single", "types"))).toPandas().set_index("ending").reindex(range(ENDINGS), fill_value=0)
    end = END.astype(np.int64)
    top = rows.where("top").orderBy(F.col("word") != F.lit(int(end)), F.desc("tokens"), "word").limit(FREQUENT + 1).toPandas()
    tokens, types = int(by_ending["tokens"].sum()), int(by_ending["types"].sum())
    rest = by_ending.sub(top.groupby("ending")[["tokens", "single", "types"]].sum(), fill_value=0).reindex(range(ENDINGS))
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    unseen = (rest["single"] + 0.5) / (rest["tokens"] + 1)
    return Vocabulary(tokens, types, words[order] if len(words) else np.array([END]), top["tokens"].to_numpy(float)[order], rest["tokens"].to_numpy(float), unseen.clip(upper=1).where(rest["tokens"] > 0, 1.0).to_numpy(float))


def _average(tables: DataFrame) -> np.ndarray | None:
    """Mean of the tasks' weight tables by their tokens, added up in groups of 32; None without any."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w.as_py(), np.float64) for w in table["weights"])
        return pa.table({"part": [table["part"][0].as_py() // 32], "tokens": [sum(table["tokens"].to_pylist())], "weights": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, tokens long, weights binary"
    tables = tables.checkpoint()
    while tables.count() > 1:
        grouped = tables.withColumn("group", F.floor(F.col("part") / 32)).groupBy("group")
        tables = grouped.applyInArrow(add, schema).checkpoint()
    total = tables.first()
    if total is None:
        return None
    return (np.frombuffer(total["weights"], np.float64) / max(1, total["tokens"])).reshape(ROWS, CLASSES).astype(np.float32)


def _trained(texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """One pass of gradient steps over all training texts, from the given weights."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slopes, seen = weights.copy(), np.full(weights.shape, 1e-2, np.float32), 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in slices(offsets):
                hashes, endings, text_of = _tokens(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                classes = vocabulary.classes(hashes, endings)
                features = _features(classes, text_of)
                seen += len(classes)
                for at in range(0, len(classes), STEP_TOKENS):
                    rows, wanted = features[at : at + STEP_TOKENS], classes[at : at + STEP_TOKENS]
                    wrong = _chances(own, rows)
                    wrong[np.arange(len(wanted)), wanted] -= 1
                    order = np.argsort(rows, axis=None)
                    used = rows.ravel()[order]
                    starts = np.flatnonzero(np.append(True, used[1:] != used[:-1]))
                    slope = np.add.reduceat(wrong[order // rows.shape[1]], starts, axis=0)
                    slope /= len(wanted)
                    slopes[used[starts]] += slope * slope
                    own[used[starts]] -= STEP_SIZE * slope / np.sqrt(slopes[used[starts]])
            part = batch.column(0)[0].as_py() if len(batch) else 0
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([seen], pa.int64()), pa.array([(own.astype(np.float64) * seen).tobytes()], pa.binary())], ["part", "tokens", "weights"])

    tables = texts.select(F.spark_partition_id().cast("long").alias("part"), "text").mapInArrow(train, "part long, tokens long, weights binary")
    found = _average(tables)
    return weights if found is None else found


def score_texts(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", passes: int = 1) -> DataFrame:
    """Learn from the texts that aren't held out, and score all.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (log10 probability from token
    counts plus one) and ``score`` (that of the model).
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(doc_id, text, held_out.alias("held_out"))
    shards, count = in_shards(rows, doc_id, text, "held_out")

    def question(table: pa.Table) -> dict[int, Message]:
        table = in_order(table)
        hashes, endings, text_of = _all_tokens(table["text"].combine_chunks().cast(pa.large_binary()))
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        learned = ~table["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(place, learned[text_of], len(words)).astype(np.uint32)
        order, cuts = split_by_bucket(words, count)
        return {b: {"word": words[part], "count": counts[part], "ending": endings[first[part]]} for b in range(count) if len(part := order[cuts[b] : cuts[b + 1]])}

    replies = ask(shards, question, _word_counts).checkpoint()
    vocabulary = _vocabulary(replies)
    weights = vocabulary.first_weights()
    for _ in range(passes):
        weights = _trained(rows.where("not held_out").select(F.col(text).alias("text")), vocabulary, weights)

    def score(table: pa.Table, answers: dict[int, Message]) -> pa.Table:
        table = in_order(table)
        hashes, endings, text_of = _all_tokens(table["text"].combine_chunks().cast(pa.large_binary()))
        words, place = np.unique(hashes, return_inverse=True)
        order, cuts = split_by_bucket(words, count)
        counts = np.zeros(len(words))
        for bucket, reply in answers.items():
            counts[order[cuts[bucket] : cuts[bucket + 1]]] = reply["count"]
        seen = counts[place]
        classes = vocabulary.classes(hashes, endings)
        chance = np.ones(len(classes))
        common = classes > FREQUENT
        ending = classes[common] - 1 - FREQUENT
        unseen = vocabulary.unseen_share[ending]
        chance[common] = np.where(seen[common] > 0, (1 - unseen) * seen[common] / np.maximum(vocabulary.class_tokens[ending], 1), unseen)
        for at in range(0, len(classes), 50_000):
            # Three tokens more give the first ones their history.
            start = max(0, at - 3)
            features = _features(classes[start : at + 50_000], text_of[start : at + 50_000])[at - start :]
            part = slice(at, at + len(features))
            chance[part] *= _chances(weights, features)[np.arange(len(features)), classes[part]]
        n = len(table)
        base = np.log10((seen + 1) / (vocabulary.tokens + vocabulary.types + 1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(np.bincount(text_of, minlength=n)),
                "n_known": pa.array(np.bincount(text_of, seen > 0, n).astype(np.int64)),
                "train_tokens": pa.array(np.full(n, vocabulary.tokens)),
                "base_score": pa.array(np.bincount(text_of, base, n)),
                "score": pa.array(np.bincount(text_of, np.log10(np.maximum(chance, 1e-300)), n)),
            }
        )

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_replies(shards, replies, score, schema)
