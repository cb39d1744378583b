"""Outages of unattended stores: payments that fail one after another, kept up to date from the stream of sales.

A micro-batch stores the new records and works out anew the outages of the stores that they concern.
So a late or revised sale lengthens, splits, joins or cancels what was reported. The cost of a batch grows with the
stored sales of these stores; only the columns that outages need are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sudsflow.functions.hashing import sha256_hex
from sudsflow.operators.streaks import breaks_before
from sudsflow.operators.versions import earliest_per_key, latest_per_key
from sudsflow.sources.pos import parse_sale, typed_sale_columns
from sudsflow.streaming.sales import ORDER
from sudsflow.streaming.state import StateStore

SUCCESS, FAILURE = "SUCESSO", "FALHA"
SALE = ("idvenda", "idlavanderia", "data", "status", "coderro")
OUTAGE_SCHEMA = "idlavanderia int, first_sale bigint, started_at timestamp_ntz, failures bigint, ended_at timestamp_ntz, error_code string"


def store_outages(sales: DataFrame, min_failures: int = 2) -> DataFrame:
    """Longest runs of at least ``min_failures`` failed sales in a store, from one row for each sale.

    Sales that neither failed nor succeeded, or lack a store or time, count for nothing. ``ended_at`` is the time of
    the successful sale after the run, ``error_code`` its most frequent code (the smaller text if several are).
    """
    decided = sales.where(F.col("status").isin(SUCCESS, FAILURE) & F.col("idlavanderia").isNotNull() & F.col("data").isNotNull())
    failed = F.col("status") == FAILURE
    runs = breaks_before(decided, "idlavanderia", "data", ["data", "idvenda"], ~failed)
    by_code = runs.groupBy("idlavanderia", "streak", F.when(failed, F.nullif("coderro", F.lit(""))).alias("code")).agg(
        F.count_if(failed).alias("n"),
        F.min(F.when(failed, F.struct("data", "idvenda"))).alias("first"),
        F.max(F.when(~failed, F.col("data"))).alias("ended_at"),
    )
    frequent = F.min(F.when(F.col("code").isNotNull(), F.struct((-F.col("n")).alias("n"), "code")))
    whole = by_code.groupBy("idlavanderia", "streak").agg(
        F.sum("n").alias("failures"), F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), frequent["code"].alias("error_code")
    )
    return whole.where(F.col("failures") >= min_failures).select(
        "idlavanderia", F.col("first.idvenda").alias("first_sale"), F.col("first.data").alias("started_at"), "failures", "ended_at", "error_code"
    )


def outage_batch(batch: DataFrame, batch_id: int, state: StateStore, min_failures: int = 2) -> None:
    """Take one micro-batch of records into the state and renew the outages that it may change."""
    if state.is_committed(batch_id):
        return
    records = batch.select(sha256_hex("payload").alias("hashid"), parse_sale("payload").alias("s"), *ORDER)
    typed = records.select("hashid", *typed_sale_columns(F.col("s")), *ORDER).select("hashid", *SALE, *ORDER)
    new = earliest_per_key(typed, ["hashid"], ORDER, ties=False).checkpoint()
    stored = state.read("versions")
    # a record delivered again keeps its first place among the versions of its sale
    versions = new if stored is None else earliest_per_key(stored.unionByName(new), ["hashid"], ORDER, ties=False)
    changed = new.select(F.col("idvenda").alias("changed")).distinct()
    # a revised sale may have moved from one store to another
    stores = versions.join(changed, F.col("idvenda").eqNullSafe(F.col("changed")), "left_semi").where("idlavanderia is not null").select("idlavanderia").distinct().checkpoint()
    latest = latest_per_key(versions, ["idvenda"], ORDER)
    writer = state.begin(batch_id)
    number = F.lit(batch_id).cast("bigint").alias("renewal")
    writer.append("versions", new)
    writer.append("stores", stores.select("*", number))
    writer.append("outages", store_outages(latest.join(stores, "idlavanderia", "left_semi"), min_failures).select("*", number))
    writer.commit()


def start_store_outages(stream: DataFrame, state_dir: str, checkpoint_dir: str, min_failures: int = 2, available_now: bool = True) -> StreamingQuery:
    """Watch a stream of point-of-sale records; :func:`reported_outages` reads the result at any time."""
    state = StateStore(stream.sparkSession, state_dir)
    writer = stream.writeStream.foreachBatch(lambda df, i: outage_batch(df, i, state, min_failures)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def reported_outages(state: StateStore) -> DataFrame:
    """Outages by all records taken so far: for each store those of its last renewal."""
    outages, stores = state.read("outages"), state.read("stores")
    if outages is None or stores is None:
        return state.spark.createDataFrame([], OUTAGE_SCHEMA)
    last = stores.groupBy("idlavanderia").agg(F.max("renewal").alias("renewal"))
    return outages.join(last, ["idlavanderia", "renewal"], "left_semi").drop("renewal")
