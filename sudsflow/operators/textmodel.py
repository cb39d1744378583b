"""Multinomial naive Bayes over tokens, trained and applied with joins and aggregates.

Training counts ``(label, token)`` pairs with one grouped aggregation.  Scoring
joins an entry's tokens to the token counts: every training entry carries a
bias token, so each entry meets every label through the join and no label x
entry cross product is ever formed.  For label ``l`` and an entry with ``T``
tokens::

    score = log P(l) + T * (log a - log(N_l + a V)) + sum over tokens seen with l of (log(n_lt + a) - log a)

which is the Laplace-smoothed naive Bayes log-likelihood.  Confidence is the
softmax of the scores over the labels of one entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIAS = "__bias__"


def train(docs: DataFrame, label_col: str = "label", tokens_col: str = "tokens", alpha: float = 1.0) -> DataFrame:
    """``(label, token, weight, base, per_token)`` model rows.

    ``weight`` = log(n_lt + a) - log a for the token; ``base`` = log prior of the
    label; ``per_token`` = log a - log(N_l + a V).
    """
    pairs = docs.select(F.col(label_col).alias("label"), F.explode(F.array_union(F.col(tokens_col), F.array(F.lit(BIAS)))).alias("token"))
    counts = pairs.groupBy("label", "token").agg(F.count("*").alias("n"))
    # two scalars: vocabulary size and number of training documents
    vocab, all_docs = counts.agg(F.count_distinct("token"), F.sum(F.when(F.col("token") == BIAS, F.col("n")))).first()
    stats = counts.where(F.col("token") == BIAS).join(
        counts.groupBy("label").agg(F.sum("n").alias("total")), "label"
    ).select(
        "label",
        (F.log(F.col("n")) - F.log(F.lit(float(all_docs or 1)))).alias("base"),
        (F.log(F.lit(alpha)) - F.log(F.col("total") + F.lit(alpha * float(vocab or 0)))).alias("per_token"),
    )
    return counts.join(stats, "label").select(
        "label", "token", (F.log(F.col("n") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("weight"), "base", "per_token"
    )


def predict(entries: DataFrame, model: DataFrame, key: Sequence[str], tokens_col: str = "tokens") -> DataFrame:
    """``(key..., suggestion, confidence)``: the most probable label of every entry."""
    keyed = entries.select(*key, F.array_union(F.col(tokens_col), F.array(F.lit(BIAS))).alias("_tokens"))
    keyed = keyed.withColumn("_t", F.size("_tokens"))
    exploded = keyed.select(*key, "_t", F.explode("_tokens").alias("token"))
    scored = (
        exploded.join(model, "token")
        .groupBy(*key, "label")
        .agg(
            (F.sum("weight") + F.first("base") + F.first("_t") * F.first("per_token")).alias("score"),
        )
    )
    per_entry = Window.partitionBy(*key)
    top = F.max("score").over(per_entry)
    probs = scored.withColumn("_p", F.exp(F.col("score") - top))
    probs = probs.withColumn("_z", F.sum("_p").over(per_entry))
    best = probs.groupBy(*key).agg(
        F.max_by(
            F.struct((F.col("_p") / F.col("_z")).alias("prob"), F.col("label")),
            F.struct(F.col("score"), F.col("label")),
        ).alias("b")
    )
    return best.select(*key, F.col("b.label").alias("suggestion"), F.least(F.lit(1.0), F.col("b.prob")).alias("confidence"))
