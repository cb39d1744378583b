"""Runs after the first one: take what planned windows allow, and renew only what new rows touch.

The raw tables outlive a run. The next run decides by them whether it is incremental, plans its
windows from the latest dates they hold, and appends the records that are new. The
current-account fact is stored by month, so new statement rows renew only the months that they fall in. A
renewal adds files and removes none; readers take the last renewal of each month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.dates import parse_dmy_date, parse_iso_timestamp, strict_dmy_date
from sudsflow.operators.raw_store import RawTable
from sudsflow.plans import gold, modes, silver
from sudsflow.plans import raw as rawjobs
from sudsflow.sources import landing
from sudsflow.sources.pos import parse_sale
from sudsflow.sources.tables import ACCOUNT_SHEETS, CARD_PAGES, LANDING_LINES, POS_CATALOG, POS_CUSTOMERS, POS_SALES, read_table

POS_FEEDS = ("vendas", "clientes", "lavanderias", "maquinas")
FILE_FEEDS = ("bank1", "bank2", "bank3", "bank1_cartao")
REPORT_SCHEMA = "feed string, mode string, stored_before bigint, inserted bigint, missed bigint"


@dataclass
class Landed:
    """What the sources offer to a run."""

    sales: DataFrame
    customers: DataFrame
    catalog: DataFrame
    sheets: DataFrame
    lines: DataFrame
    pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Landed:
        names = (POS_SALES, POS_CUSTOMERS, POS_CATALOG, ACCOUNT_SHEETS, LANDING_LINES, CARD_PAGES)
        return cls(*(read_table(spark, folder, name) for name in names))

    def batches(self) -> dict[str, DataFrame]:
        """Envelopes for each raw table; the append removes copies."""
        return {
            "laundry_system": rawjobs.pos_feed_batch(self.sales, self.customers, self.catalog),
            **{name: rawjobs.file_batch(name, self.sheets, self.lines, self.pages) for name in FILE_FEEDS},
        }


def within(moment: Column, windows: list[Row]) -> Column:
    """Whether a date or time lies in one of the planned windows, ends included; never for NULL."""
    inside = F.lit(False)
    for window in windows:
        inside = inside | moment.cast("timestamp_ntz").between(F.lit(window["window_start"]).cast("timestamp_ntz"), F.lit(window["window_end"]).cast("timestamp_ntz"))
    return F.coalesce(inside, F.lit(False))


def planned_windows(layer: rawjobs.RawLayer, batches: dict[str, DataFrame], run_time: dt.datetime) -> tuple[str, dict[str, list[Row]]]:
    """Mode of the next run and the windows of each source, from what the raw tables hold."""
    stored = {name: layer.read(name) for name in batches}
    held = {name: df if df is not None else batches[name].where("false") for name, df in stored.items()}
    mode = modes.stored_load_mode(layer).checkpoint()
    marks = modes.high_water_marks(held, rawjobs.raw_entity(held["laundry_system"], "vendas")).checkpoint()
    windows: dict[str, list[Row]] = {}
    for window in modes.extraction_windows(mode, marks, run_time).collect():
        windows.setdefault(window["source"], []).append(window)
    return mode.first()["mode"], windows


def taken(name: str, batch: DataFrame, windows: dict[str, list[Row]]) -> DataFrame:
    """The records of a batch that the run asks for; feeds without windows are taken whole."""
    if name == "laundry_system":
        sold = parse_iso_timestamp(parse_sale("payload")["data"])
        return batch.where((F.col("basename") != "vendas") | within(sold, windows.get(name, [])))
    dates = {"bank1": "data", "bank2": "data_de_vencimento"}
    return batch.where(within(strict_dmy_date(dates[name]), windows.get(name, []))) if name in dates else batch


def feed_counts(name: str, rows: DataFrame | None) -> dict[str, int]:
    """Distinct records of each feed of a raw table."""
    if rows is None:
        return {}
    if name != "laundry_system":
        return {name: rows.select("hashid").distinct().count()}
    return dict(tuple(r) for r in rows.select("basename", "hashid").distinct().groupBy("basename").count().collect())


def run_planned_load(layer: rawjobs.RawLayer, landed: Landed, run_time: dt.datetime = modes.DEFAULT_RUN_TIME, plan: tuple[str, dict[str, list[Row]]] | None = None) -> DataFrame:
    """Append what the planned windows take; one row for each feed.

    ``missed`` counts offered records that are neither stored nor asked for. ``plan`` repeats a run with the
    windows of an earlier one; then nothing is inserted.
    """
    batches = landed.batches()
    mode, windows = plan or planned_windows(layer, batches, run_time)
    before, after, missed = {}, {}, {}
    for name, batch in batches.items():
        before |= feed_counts(name, layer.read(name))
        rawjobs.ingest(layer, name, taken(name, batch, windows))
        stored = layer.read(name)
        after |= feed_counts(name, stored)
        keys = list(layer.table(name).key)
        missed |= feed_counts(name, batch if stored is None else batch.join(stored.select(*keys), keys, "left_anti"))
    rows = [(feed, mode, before.get(feed, 0), after.get(feed, 0) - before.get(feed, 0), missed.get(feed, 0)) for feed in POS_FEEDS + FILE_FEEDS]
    return layer.spark.createDataFrame(rows, REPORT_SCHEMA)


# ------------------------------------------------------------------ current-account fact by month


def statement_month(name: str) -> Column:
    """First day of the month of a raw statement row; NULL if its date can't be read."""
    return F.trunc(parse_dmy_date("data") if name == "bank1" else F.col("data_lancamento"), "month")


@dataclass
class MonthlyLedger:
    """The current-account fact, stored in one folder for each renewal of a month."""

    layer: rawjobs.RawLayer
    path: str
    rules: DataFrame
    overrides: DataFrame
    taxonomy: DataFrame

    def load(self, landed: dict[str, DataFrame]) -> list[dt.date]:
        """Append envelopes of bank 1 and bank 3 and renew the months of the new ones, which are returned."""
        months = set()
        for name, batch in landed.items():
            new = rawjobs.ingest(self.layer, name, batch).inserted
            months |= {r[0] for r in new.select(statement_month(name)).distinct().collect()}
        touched = sorted(months - {None})
        if touched:
            self._renew(touched)
        return touched

    def _renew(self, months: list[dt.date]) -> None:
        """Rebuild the entries of some months from all their raw rows, as their next renewal."""
        rows = {}
        for name, columns in (("bank1", rawjobs.BANK1_COLUMNS), ("bank3", landing.BANK3_COLUMNS)):
            stored = self.layer.read(name)
            rows[name] = stored.select(*columns).where(statement_month(name).isin(months)) if stored is not None else rawjobs.no_records(self.layer.spark, name)
        entries = gold.ledger_entries(silver.bank1(rows["bank1"]), silver.bank3(rows["bank3"]))
        keyed = gold.attach_taxonomy_key(gold.categorise(entries, self.rules, self.overrides, "ledger"), self.taxonomy)
        # the bank's name is stored, as its number may change when a bank is added
        fact = keyed.select(
            "ds_banco", "cd_transacao", "dt_transacao", "fl_debito", "cd_detalhetransacao", F.col("vl_transacao").cast("decimal(14,2)").alias("vl_transacao"), F.trunc("dt_transacao", "month").alias("month")
        )
        stored = self._stored()
        number = 1 if stored is None else stored.agg(F.max("renewal")).first()[0] + 1
        fact.withColumn("renewal", F.lit(number)).repartition("month").write.mode("append").partitionBy("month", "renewal").parquet(self.path)

    def _stored(self) -> DataFrame | None:
        return RawTable(self.layer.spark, self.path, key=("cd_transacao",)).stored()

    def read(self, renewed: list[dt.date]) -> DataFrame:
        """The whole fact; ``fl_rebuilt`` marks the months that were renewed last."""
        stored = self._stored()
        last = stored.groupBy("month").agg(F.max("renewal").alias("renewal"))
        stored = stored.join(last, ["month", "renewal"], "left_semi")
        banks = gold.banks(stored, stored)
        flag = F.col("month").isin(renewed) if renewed else F.lit(False)
        return stored.join(banks, "ds_banco").select("cd_transacao", "cd_banco", "dt_transacao", "fl_debito", "cd_detalhetransacao", "vl_transacao", flag.alias("fl_rebuilt"))
