"""Prepare a corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.llm.decontamination import cut_benchmark_text
from sudsflow.llm.language_id import language_profiles, least_scores, length_digits, predicted_language
from sudsflow.llm.mixing import mix, token_count
from sudsflow.llm.numbering import numbered_rows
from sudsflow.llm.queries import source_domain
from sudsflow.llm.repeats import cut_repeats
from sudsflow.llm.simhash import near_duplicate_groups
from sudsflow.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text resembles a language of the corpus; all with letters if none is labelled."""
    lettered = F.col("text").rlike(r"\p{L}")
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(lettered)
    # the least scores need the scores of all texts first, so these are kept
    scored = docs.withColumn("_found", predicted_language(F.col("text"), profiles)).checkpoint()
    least = F.array(*map(F.lit, least_scores(scored, "_found")))
    return scored.where(lettered & (F.col("_found")["score"] >= F.get(least, length_digits(F.col("text"))))).drop("_found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or any if none has an id."""
    rows = numbered_rows(docs, "_row")
    groups = near_duplicate_groups(rows, "_row", shingle_words=3, max_bits=3).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes that an earlier one has; those that have nothing else go."""
    cut = cut_repeats(docs, length=50).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"\S"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    cut = cut_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Half of all tokens, shared equally by the languages and by the sources of each, with ``epochs``."""
    levels = {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, token_count("text"), share=0.5, max_epochs=4, seed=10)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmark_text),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
