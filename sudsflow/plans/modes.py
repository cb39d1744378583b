"""Load mode, high-water marks and extraction windows.

Foundation mode re-reads every source from its backfill start; incremental mode
starts from the latest business date already landed (minus a safety overlap).
The mode is incremental only when every raw table holds rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsflow.functions.dates import parse_iso_timestamp, strict_dmy_date
from sudsflow.operators.windows import date_windows, timestamp_windows
from sudsflow.plans import raw as rawjobs
from sudsflow.sources import landing, statements
from sudsflow.sources.pos import parse_sale
from sudsflow.sources.tables import ACCOUNT_SHEETS, CARD_PAGES, LANDING_LINES, POS_CATALOG, POS_CUSTOMERS, POS_SALES, read_table

DEFAULT_RUN_TIME = dt.datetime(2026, 1, 10, 12, 0, 0)

# Backfill ranges per source and the incremental margins around the high-water mark.
FOUNDATION = {
    "bank1": (dt.date(2023, 12, 14), dt.date(2025, 12, 31)),
    "bank2": (dt.date(2024, 3, 27), dt.date(2025, 12, 31)),
    "laundry_system": (dt.datetime(2024, 4, 1, 0, 0, 0), dt.datetime(2025, 12, 31, 23, 59, 59)),
}
BANK1_FORWARD_DAYS = 2
BANK2_BACK_DAYS, BANK2_FORWARD_DAYS = 60, 90
API_OVERLAP_SECONDS = 5
BANK_WINDOW_DAYS = 150


def raw_presence(tables: dict[str, DataFrame]) -> DataFrame:
    """``(raw_table, has_data, mode)``: incremental only when every table has a row."""
    parts = [
        df.limit(1).groupBy().count().select(F.lit(name).alias("raw_table"), (F.col("count") > 0).alias("has_data"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    everything = Window.partitionBy(F.lit(1))  # one row per raw table
    mode = F.when(F.bool_and("has_data").over(everything), "incremental").otherwise("foundation")
    return out.withColumn("mode", mode)


def _records(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """What a first ingest would load; copies stay, as neither a first row nor a latest date depends on them."""
    lines = read_table(spark, folder, LANDING_LINES)
    return {
        "laundry_system": rawjobs.pos_feed_batch(*(read_table(spark, folder, t) for t in (POS_SALES, POS_CUSTOMERS, POS_CATALOG))),
        "bank1": rawjobs.bank1_rows(read_table(spark, folder, ACCOUNT_SHEETS)),
        "bank2": landing.receivable_records(lines),
        "bank3": landing.bank3_parse(lines)[0],
        "bank1_cartao": statements.extract_purchases(read_table(spark, folder, CARD_PAGES)),
    }


def choose_load_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Foundation or incremental mode from the raw tables a first ingest of ``folder`` fills."""
    return raw_presence(_records(spark, folder))


def stored_load_mode(layer: rawjobs.RawLayer) -> DataFrame:
    """The same decision over the raw tables actually stored in ``layer``."""
    spark = layer.spark
    tables = {}
    for name in rawjobs.RAW_TABLES:
        df = layer.read(name)
        tables[name] = df if df is not None else spark.range(0)
    return raw_presence(tables)


def high_water_marks(records: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    """Latest landed business date or time per source (NULL when a source has none)."""
    marks = [
        records["bank1"].agg(F.max(strict_dmy_date("data")).cast("timestamp_ntz").alias("h")).select(
            F.lit("bank1").alias("source"), "h"
        ),
        records["bank2"].agg(F.max(strict_dmy_date("data_de_vencimento")).cast("timestamp_ntz").alias("h")).select(
            F.lit("bank2").alias("source"), "h"
        ),
        records["bank3"].agg(F.max("data_lancamento").cast("timestamp_ntz").alias("h")).select(
            F.lit("bank3").alias("source"), "h"
        ),
        records["bank1_cartao"].agg(F.max(strict_dmy_date("data_transacao")).cast("timestamp_ntz").alias("h")).select(
            F.lit("bank1_cartao").alias("source"), "h"
        ),
        sales.agg(F.max(parse_iso_timestamp(parse_sale("payload")["data"])).alias("h")).select(
            F.lit("laundry_system").alias("source"), "h"
        ),
    ]
    out = marks[0]
    for m in marks[1:]:
        out = out.unionByName(m)
    return out.withColumnRenamed("h", "high_water")


def extraction_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    return high_water_marks(_records(spark, folder), read_table(spark, folder, POS_SALES))


def extraction_windows(mode: DataFrame, marks: DataFrame, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Windows per source for the chosen mode (both inputs are one-row-per-source tables)."""
    spark = mode.sparkSession
    incremental = mode.select(F.col("raw_table").alias("source"), (F.col("mode") == "incremental").alias("incremental"))
    today = F.lit(run_time.date().isoformat()).cast("date")
    cfg = spark.createDataFrame(
        [
            ("bank1", FOUNDATION["bank1"][0], FOUNDATION["bank1"][1]),
            ("bank2", FOUNDATION["bank2"][0], FOUNDATION["bank2"][1]),
        ],
        "source string, f_start date, f_end date",
    )
    banks = cfg.join(marks, "source", "left").join(F.broadcast(incremental), "source")
    h = F.to_date("high_water")
    inc_start = F.when(F.col("source") == "bank1", F.coalesce(h, F.col("f_start"))).otherwise(
        F.coalesce(F.date_sub(h, BANK2_BACK_DAYS), F.col("f_start"))
    )
    inc_end = F.when(F.col("source") == "bank1", F.date_add(today, BANK1_FORWARD_DAYS)).otherwise(
        F.date_add(today, BANK2_FORWARD_DAYS)
    )
    bank_ranges = banks.select(
        "source",
        F.when(F.col("incremental"), inc_start).otherwise(F.col("f_start")).alias("start"),
        F.when(F.col("incremental"), inc_end).otherwise(F.col("f_end")).alias("end"),
    )
    api_cfg = spark.createDataFrame(
        [("laundry_system", *FOUNDATION["laundry_system"])], "source string, f_start timestamp_ntz, f_end timestamp_ntz"
    )
    api = api_cfg.join(marks, "source", "left").join(F.broadcast(incremental), "source")
    overlap = F.expr(f"INTERVAL {API_OVERLAP_SECONDS} SECONDS")
    api_ranges = api.select(
        "source",
        F.when(F.col("incremental"), F.coalesce(F.col("high_water") - overlap, F.col("f_start")))
        .otherwise(F.col("f_start"))
        .alias("start"),
        F.when(F.col("incremental"), F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")).otherwise(F.col("f_end")).alias("end"),
    )
    return date_windows(bank_ranges, BANK_WINDOW_DAYS).unionByName(timestamp_windows(api_ranges))


def plan_extraction_windows(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    records = _records(spark, folder)
    mode = raw_presence(records)
    marks = high_water_marks(records, read_table(spark, folder, POS_SALES))
    return extraction_windows(mode, marks, run_time)


