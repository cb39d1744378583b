"""Category suggestions for the review queue, learned from already categorised entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.numbers import shortest_decimal_text
from sudsflow.functions.text import canonical_text
from sudsflow.operators.textmodel import predict, train
from sudsflow.plans import gold
from sudsflow.plans.rules import REVIEW_LABEL
from sudsflow.session import checkpoint_root
from sudsflow.sources.tables import CATEGORY_TAXONOMY, read_table

ENTRY_KEY = ("source", "cd_transacao", "dt_transacao", "vl_transacao", "fl_debito", "texto_busca")


def features(entries: DataFrame) -> Column:
    """Tokens of an entry: words of its search text, source, debit flag and amount shape."""
    words = F.filter(F.split(canonical_text("texto_busca"), " "), lambda w: w != "")
    amount = F.col("vl_transacao").cast("double")
    magnitude = F.when(amount.isNull(), F.lit("none")).otherwise(
        F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("+")), F.floor(F.log2(F.abs(amount) + 1)).cast("string"))
    )
    small = F.when(F.abs(amount) < 10, F.concat(F.lit("amount:"), shortest_decimal_text(amount)))
    extra = F.array(
        F.concat(F.lit("source:"), F.col("source")),
        F.concat(F.lit("debit:"), F.coalesce(F.col("fl_debito").cast("string"), F.lit("null"))),
        F.concat(F.lit("size:"), magnitude),
        small,
    )
    return F.concat(words, F.filter(extra, lambda t: t.isNotNull()))


def categorised_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and card entries with their decided category, in one frame."""
    cols = ["cd_transacao", "dt_transacao", F.col("vl_transacao").cast("double").alias("vl_transacao"), "fl_debito", "texto_busca", "category"]
    ledger = gold.categorised_ledger(spark, folder).select(F.lit("ledger").alias("source"), *cols)
    cards = gold.categorised_cards(spark, folder).select(
        F.lit("card").alias("source"),
        "cd_transacao",
        "dt_transacao",
        F.col("vl_transacao").cast("double").alias("vl_transacao"),
        (F.col("vl_transacao") > 0).alias("fl_debito"),
        "texto_busca",
        "category",
    )
    return ledger.unionByName(cards)


def training_set(entries: DataFrame, taxonomy: DataFrame) -> DataFrame:
    labels = taxonomy.select(F.col("descricao").alias("category")).where(F.col("category") != REVIEW_LABEL).distinct()
    return entries.join(F.broadcast(labels), "category", "left_semi")


def suggest(entries: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(source, cd_transacao, suggestion, confidence)`` for each entry awaiting review."""
    docs = training_set(entries, taxonomy).select(F.col("category").alias("label"), features(entries).alias("tokens"))
    model = train(docs)
    queue = entries.where(F.col("category") == REVIEW_LABEL)
    distinct = queue.select(*ENTRY_KEY).distinct().withColumn("tokens", features(queue))
    guessed = predict(distinct, model, list(ENTRY_KEY))
    cond = [F.col(f"q.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ENTRY_KEY]
    return queue.alias("q").join(guessed.alias("g"), cond, "left").select(
        F.col("q.source").alias("source"), F.col("q.cd_transacao").alias("cd_transacao"), "g.suggestion", "g.confidence"
    )


def holdout_accuracy(entries: DataFrame, taxonomy: DataFrame, min_support: int = 20) -> float:
    """Share of held-out entries (fingerprint ending in 0 or 1) whose category is reproduced.

    Only categories with at least ``min_support`` training entries are scored.
    """
    labelled = training_set(entries, taxonomy)
    held = F.col("cd_transacao").rlike("[01]$")
    train_part = labelled.where(~held)
    test_part = labelled.where(held)
    support = train_part.groupBy("category").agg(F.count("*").alias("n")).where(F.col("n") >= min_support)
    docs = train_part.select(F.col("category").alias("label"), features(train_part).alias("tokens"))
    model = train(docs)
    tests = test_part.join(support.select("category"), "category", "left_semi")
    keyed = tests.select(*ENTRY_KEY, "category").withColumn("tokens", features(tests))
    guessed = predict(keyed.select(*ENTRY_KEY, "tokens").distinct(), model, list(ENTRY_KEY))
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ENTRY_KEY]
    scored = keyed.alias("k").join(guessed.alias("g"), cond, "left").agg(
        F.count("*").alias("n"), F.count_if(F.col("suggestion") == F.col("category")).alias("hit")
    ).first()
    return (scored["hit"] / scored["n"]) if scored["n"] else 1.0


def learn_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    # categorised entries feed training, the vocabulary count and the queue: compute them once
    entries = categorised_entries(spark, folder).checkpoint(eager=True)
    return suggest(entries, read_table(spark, folder, CATEGORY_TAXONOMY))
