"""Streams of point-of-sale records landed as Parquet files (one file per extraction run).

* :func:`start_sales_silver` keeps typed sales, each distinct record once.
* :func:`start_store_hourly_revenue` counts successful sales per store and hour,
  dropping records that arrive more than ``late_hours`` behind the latest event
  seen in earlier extraction runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sudsflow.functions.hashing import sha256_hex
from sudsflow.operators.versions import earliest_per_key
from sudsflow.sources.pos import LOCAL_OFFSET, parse_sale, sale_time_utc, typed_sale_columns
from sudsflow.streaming.landing import ANY_AGE
from sudsflow.streaming.state import StateStore

POS_SALES_SCHEMA = "fetch_id bigint, page_no int, item_no int, extracted_at timestamp_ntz, payload string"
ORDER = ["extracted_at", "fetch_id", "page_no", "item_no"]
STREAM_SALE_COLUMNS = (
    "idvenda",
    "idlavanderia",
    "data",
    "status",
    "tipopagamento",
    "valor",
    "valorsemdesconto",
    "requisicao",
    "cpfcliente",
    "hashid",
)


def sales_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Records of the extraction files landing in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(POS_SALES_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_sales_silver(
    stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain typed silver sales from a record stream, each distinct record once.

    Spark's state store remembers the hashes, so a batch reads no earlier ones; the file sink keeps
    only finished batches. On a large feed use the RocksDB state store, which holds more than memory.
    """
    records = stream.select(sha256_hex("payload").alias("hashid"), "payload").dropDuplicates(["hashid"])
    typed = records.select("hashid", parse_sale("payload").alias("s")).select(*typed_sale_columns(F.col("s")), "hashid")
    writer = typed.select(*STREAM_SALE_COLUMNS).writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_revenue_batch(batch: DataFrame, batch_id: int, state: StateStore, late_hours: int = 48) -> None:
    """Process one micro-batch of records into the committed window state.

    Within the batch every extraction run is its own logical batch: its
    watermark is the latest event time of all earlier runs minus ``late_hours``.
    """
    if state.is_committed(batch_id):
        return
    s = parse_sale("payload")
    rows = batch.select(
        *ORDER,
        sha256_hex("payload").alias("hashid"),
        (sale_time_utc(s) - F.expr(LOCAL_OFFSET)).alias("event_time"),
        s["idLavanderia"].try_cast("int").alias("idlavanderia"),
        s["status"].alias("status"),
        s["valor"].try_cast("double").alias("valor"),
    )
    seen = state.read("seen")
    firsts = earliest_per_key(rows, ["hashid"], ORDER)
    if seen is not None:
        firsts = firsts.join(seen, "hashid", "left_anti")
    progress = state.read("progress")
    before = progress.agg(F.max("max_event")).first()[0] if progress is not None else None
    # one row per extraction run in this micro-batch (bounded by the trigger size)
    runs = rows.groupBy("extracted_at").agg(F.max("event_time").alias("run_max"))
    earlier = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("run_max").over(earlier)
    if before is not None:
        prior_max = F.greatest(F.coalesce(prior_max, F.lit(before)), F.lit(before))
    runs = runs.select("extracted_at", (prior_max - F.expr(f"INTERVAL {late_hours} HOURS")).alias("watermark"))
    marked = firsts.join(F.broadcast(runs), "extracted_at", "left")
    late = F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark"))
    writer = state.begin(batch_id)
    writer.append(
        "late", marked.groupBy("extracted_at").agg(F.count_if(late).alias("dropped"), F.count("*").alias("records"))
    )
    kept = marked.where(~late & (F.col("status") == "SUCESSO"))
    writer.append(
        "windows",
        kept.groupBy("idlavanderia", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
            F.count("*").alias("sales"), F.sum("valor").alias("gross")
        ),
    )
    writer.append("seen", rows.select("hashid").distinct())
    writer.append("progress", rows.agg(F.max("event_time").alias("max_event")))
    writer.commit()


def start_store_hourly_revenue(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, late_hours: int = 48, available_now: bool = True
) -> StreamingQuery:
    state = StateStore(stream.sparkSession, state_dir)
    writer = stream.writeStream.foreachBatch(lambda df, i: hourly_revenue_batch(df, i, state, late_hours)).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_revenue(state: StateStore) -> DataFrame | None:
    """Current result: successful sales and revenue per store and hour window."""
    windows = state.read("windows")
    if windows is None:
        return None
    return windows.groupBy("idlavanderia", "window_start").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("gross").alias("gross")
    )


def late_records(state: StateStore) -> DataFrame | None:
    """Records dropped as late, per extraction run (the side output)."""
    return state.read("late")
