"""Rules layer: the three hand-kept categorisation tables, validated before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.operators.constraints import key_violations
from sudsflow.operators.rules import with_validity
from sudsflow.sources.tables import CATEGORY_RULES, CATEGORY_TAXONOMY, read_table

# The category every unexplained transaction falls into, awaiting manual review.
REVIEW_LABEL = "Transação não Identificada - Avaliar"


def validated_rules(rules: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every rule row with ``valid`` (pattern compiles) and ``label_known`` (in the taxonomy)."""
    labels = taxonomy.select(F.col("descricao").alias("label")).distinct().withColumn("label_known", F.lit(True))
    checked = with_validity(rules.select("priority", "pattern", "label"))
    return checked.join(F.broadcast(labels), "label", "left").select(
        "priority", "pattern", "label", "valid", F.coalesce("label_known", F.lit(False)).alias("label_known")
    )


def override_labels(overrides: DataFrame) -> DataFrame:
    """One label per fingerprint (the smallest, should a key be repeated)."""
    return overrides.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
        F.min("label").alias("override")
    )


def rule_table_checks(overrides: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Duplicate or NULL keys of the override and taxonomy tables."""
    return key_violations(overrides, "category_overrides", ["fingerprint"]).unionByName(
        key_violations(taxonomy, "category_taxonomy", ["cd_descricao"])
    )


def load_rule_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the rule tables; returns every rule with its validity flags."""
    return validated_rules(read_table(spark, folder, CATEGORY_RULES), read_table(spark, folder, CATEGORY_TAXONOMY))


def invalid_rules(spark: SparkSession, folder: str) -> DataFrame:
    return load_rule_tables(spark, folder).where(~F.col("valid"))
