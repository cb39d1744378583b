"""Each operator applied to the whole tables of a data folder.

The operators keep their own interfaces; the functions here add the columns that
consumers of the stored results expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.llm.centroids import cluster_vectors
from sudsflow.llm.decontamination import benchmark_hits
from sudsflow.llm.language_id import language_profiles, predicted_language
from sudsflow.llm.language_model import score_texts
from sudsflow.llm.mixing import mix, token_count
from sudsflow.llm.neighbours import compare_with_next
from sudsflow.llm.periodic_runs import periodic_runs
from sudsflow.llm.repeats import repeat_report
from sudsflow.llm.simhash import near_duplicate_groups
from sudsflow.llm.token_counts import count_tokens
from sudsflow.llm.toxicity import fit_toxicity, toxicity_score
from sudsflow.llm.url_trust import ALLOW, BLOCK, judged_urls
from sudsflow.session import new_work_dir

#: Rules for urls: a verdict, and the host and path that it is for.
URL_RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int, number: int) -> Column:
    """Whether a row belongs to one fold; a NULL key belongs to none."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % folds).eqNullSafe(F.lit(number))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand inside passages of benchmark items."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word-piece tokens of each document."""
    return count_tokens(table(spark, data_dir, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "n_words", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang", fold("doc_id", 4, 2).alias("held_out"))
    profiles = language_profiles(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", predicted_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of each document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise hashes of each document, of an edited copy, and how alike they are."""
    return compare_with_next(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of the labels."""
    labels = table(spark, data_dir, "labels").where(~fold("doc_id", 5, 0))
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", fold("doc_id", 5, 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_domain() -> Column:
    """Family of a source: its name without the number, as in ``web`` for ``web12``."""
    return F.regexp_extract("source", "^(.*?)[0-9]*$", 1)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen so that languages share the tokens equally, and sources within each."""
    path = f"{new_work_dir(spark, 'mix')}/counts"
    table(spark, data_dir, "documents").select("doc_id", "lang", "source", token_count("text").alias("n_tokens")).write.parquet(path)
    documents = spark.read.parquet(path)
    levels = {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}
    return mix(documents, levels, F.col("n_tokens"), share=0.5, max_epochs=4, seed=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes that an earlier one has."""
    return repeat_report(table(spark, data_dir, "documents"), length=50)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, from a model of six sevenths of them."""
    return score_texts(table(spark, data_dir, "documents"), fold("doc_id", 7, 2))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for its url or else by the links between hosts."""
    return judged_urls(table(spark, data_dir, "pages"), URL_RULES)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector, with the inertia of the cluster and of all."""
    assigned, centroids = cluster_vectors(table(spark, data_dir, "embeddings"), dimensions=64, clusters=40, rounds=5, seed=2)
    texts = [(number, ",".join(map(str, centroid))) for number, centroid in enumerate(centroids)]
    named = spark.createDataFrame(texts, "cluster int, centroid string").select("cluster", F.sha2("centroid", 256).alias("centroid_sha256"))
    exact = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"))
    total = exact.agg(F.sum("inertia").try_cast("long").alias("inertia"))
    clusters = exact.select("cluster", F.col("inertia").try_cast("long").alias("cluster_inertia")).join(named, "cluster").crossJoin(total)
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest run, and hashes of all runs and of the text without repetitions."""
    found = periodic_runs(documents)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    by_length = F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run")))
    rows = found.withColumn("longest", F.array_max(by_length)["run"])
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
