"""Customer history and identity resolution over the customer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.operators.graph import connected_components, star_edges
from sudsflow.operators.history import versions
from sudsflow.sources.pos import CUSTOMER_SCHEMA
from sudsflow.sources.tables import POS_CUSTOMERS, read_table

TRACKED = ("cpf", "nome", "email", "telefone", "genero")
ANONYMOUS_CPF = "00000000000"


def _snapshots(customers: DataFrame) -> DataFrame:
    c = F.from_json("payload", CUSTOMER_SCHEMA)
    return customers.select(c.alias("c"), "extracted_at", "fetch_id").select(
        F.col("c.id").try_cast("bigint").alias("id"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        "fetch_id",
        *[F.col(f"c.{t}").alias(t) for t in TRACKED],
    )


def change_history(customers: DataFrame) -> DataFrame:
    """One row per customer version with its validity interval."""
    snaps = _snapshots(customers)
    out = versions(snaps, "id", "extracted_at", TRACKED, tie_breakers=("fetch_id",))
    return out.select("id", "valid_from", "valid_to", "is_current", *TRACKED)


def identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids grouped transitively through shared tax id, e-mail or phone."""
    snaps = _snapshots(customers)
    email = F.lower(F.trim("email"))
    values = F.array(
        F.when(F.col("cpf").isNotNull() & (F.col("cpf") != ANONYMOUS_CPF), F.concat(F.lit("cpf:"), F.col("cpf"))),
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("email:"), email)),
        F.when(F.col("telefone").isNotNull() & (F.col("telefone") != ""), F.concat(F.lit("phone:"), F.col("telefone"))),
    )
    ids = snaps.where(F.col("id").isNotNull())
    memberships = (
        ids.select(F.col("id").alias("node"), F.explode(values).alias("value")).where(F.col("value").isNotNull()).distinct()
    )
    nodes = ids.select(F.col("id").alias("node")).distinct()
    comps = connected_components(nodes, star_edges(memberships))
    sizes = comps.groupBy("component").agg(F.count("*").alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size"
    )


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return change_history(read_table(spark, folder, POS_CUSTOMERS))


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    return identity_groups(read_table(spark, folder, POS_CUSTOMERS))
