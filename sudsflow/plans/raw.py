"""Raw layer: landed inputs -> hashed envelopes -> append-only raw tables.

Five raw tables exist: ``laundry_system`` (API records of four entities tagged
by ``basename``), ``bank1`` (account sheets), ``bank3`` (statement CSVs),
``bank2`` (receivable CSVs) and ``bank1_cartao`` (card statements).  Every record
is stored once, keyed by the SHA-256 of its payload text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.hashing import sha256_hex
from sudsflow.operators.grid import grid_fields
from sudsflow.operators.raw_store import RawTable
from sudsflow.operators.versions import earliest_per_key
from sudsflow.session import checkpoint_root, new_work_dir
from sudsflow.sources import landing, statements
from sudsflow.sources.tables import (
    ACCOUNT_SHEETS,
    CARD_PAGES,
    LANDING_LINES,
    POS_CATALOG,
    POS_CUSTOMERS,
    POS_SALES,
    read_table,
)

RAW_TABLES = ("laundry_system", "bank1", "bank2", "bank3", "bank1_cartao")

POS_ORDER = ("timestampextraction", "fetch_id", "page_no", "item_no")
POS_COLUMNS = ("basename", "hashid", "payload", *POS_ORDER)

BANK1_COLUMNS = ("data", "documento", "historico", "debito", "credito", "saldo", "descricao")
# Sheet headers sometimes lose their accented letters; these names mean the same columns.
BANK1_SPELLINGS = {"historico": "histrico", "debito": "dbito", "credito": "crdito", "descricao": "descrio"}


def envelope(records: DataFrame, columns: Sequence[str], load_time: Column | None = None) -> DataFrame:
    """Wrap records as ``(hashid, payload, timestampextraction, <columns>)``.

    The payload is JSON with keys in sorted order and NULLs written out, so equal
    records always hash alike.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]), {"ignoreNullFields": "false"})
    stamp = load_time if load_time is not None else F.localtimestamp()
    return records.select(
        sha256_hex(payload).alias("hashid"), payload.alias("payload"), stamp.alias("timestampextraction"), *records.columns
    )


# ------------------------------------------------------------------ point of sale


def pos_feed_batch(sales: DataFrame, customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """All API records as one batch tagged by entity, before deduplication."""

    def part(df: DataFrame, basename: Column, positions: bool) -> DataFrame:
        pos = (
            [F.col("page_no").cast("int"), F.col("item_no").cast("int")]
            if positions
            else [F.lit(None).cast("int"), F.lit(None).cast("int")]
        )
        return df.select(
            basename.alias("basename"),
            sha256_hex("payload").alias("hashid"),
            F.col("payload"),
            F.col("extracted_at").cast("timestamp_ntz").alias("timestampextraction"),
            F.col("fetch_id").cast("bigint").alias("fetch_id"),
            pos[0].alias("page_no"),
            pos[1].alias("item_no"),
        )

    return (
        part(sales, F.lit("vendas"), True)
        .unionByName(part(customers, F.lit("clientes"), False))
        .unionByName(part(catalog, F.col("entity"), False))
    )


def pos_feed_records(sales: DataFrame, customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (basename, hashid): the earliest copy by extraction time and position."""
    batch = pos_feed_batch(sales, customers, catalog)
    return earliest_per_key(batch, ["basename", "hashid"], list(POS_ORDER), ties=False)


def pos_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The point-of-sale raw table a first ingest of ``folder`` produces."""
    return pos_feed_records(
        read_table(spark, folder, POS_SALES),
        read_table(spark, folder, POS_CUSTOMERS),
        read_table(spark, folder, POS_CATALOG),
    )


def raw_entity(raw: DataFrame, basename: str) -> DataFrame:
    """Rows of one entity; partition pruning applies when the table is partitioned by basename."""
    return raw.where(F.col("basename") == basename)


# ------------------------------------------------------------------ bank 1 sheets


def bank1_rows(sheets: DataFrame) -> DataFrame:
    """Statement rows of the cleaned sheets with their file and row, under the canonical column names."""
    return grid_fields(sheets, {c: (c, BANK1_SPELLINGS[c]) if c in BANK1_SPELLINGS else (c,) for c in BANK1_COLUMNS})


def bank1_records(sheets: DataFrame) -> DataFrame:
    """Distinct statement rows of all sheets."""
    return bank1_rows(sheets).select(*BANK1_COLUMNS).distinct()


# ------------------------------------------------------------------ bank 3 statements


def bank3_records(lines: DataFrame) -> DataFrame:
    entries, _ = landing.bank3_parse(lines)
    return entries.drop("file_name", "line_no").distinct()


# ------------------------------------------------------------------ receivables


def receivable_records(lines: DataFrame) -> DataFrame:
    return landing.distinct_receivables(landing.receivable_records(lines))


# ------------------------------------------------------------------ card statements


def card_records(pages: DataFrame) -> DataFrame:
    return statements.extract_purchases(pages).distinct()


# ------------------------------------------------------------------ the raw layer


@dataclass
class RawLayer:
    """The five raw tables below one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> RawTable:
        path = f"{self.root}/{name}"
        if name == "laundry_system":
            return RawTable(self.spark, path, key=("basename", "hashid"), partition_by=("basename",))
        if name == "bank2":
            return RawTable(self.spark, path, key=("hashid",), version=("last_file", "last_line"))
        return RawTable(self.spark, path, key=("hashid",))

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()


def file_batch(name: str, sheets: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Envelopes of one of the raw tables that are loaded from files."""
    if name == "bank1":
        return envelope(bank1_records(sheets), BANK1_COLUMNS)
    if name == "bank3":
        return envelope(bank3_records(lines), landing.BANK3_COLUMNS)
    if name == "bank2":
        return envelope(receivable_records(lines), landing.RECEIVABLE_COLUMNS)
    if name == "bank1_cartao":
        return envelope(card_records(pages), statements.RECORD_COLUMNS)
    raise ValueError(f"unknown raw table {name!r}")


def no_records(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the columns of bank 1 or bank 3 records."""
    bank3 = "data_lancamento date, data_contabil date, titulo string, descricao string, entrada double, saida double, saldo_do_dia double"
    return spark.createDataFrame([], bank3 if name == "bank3" else ", ".join(f"{c} string" for c in BANK1_COLUMNS))


def _records_for(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """What a data folder offers to a raw table; the append removes copies."""
    if name == "laundry_system":
        return pos_feed_batch(*(read_table(spark, folder, t) for t in (POS_SALES, POS_CUSTOMERS, POS_CATALOG)))
    return file_batch(name, *(read_table(spark, folder, t) for t in (ACCOUNT_SHEETS, LANDING_LINES, CARD_PAGES)))


def ingest(layer: RawLayer, name: str, batch: DataFrame):
    """Append a batch of envelopes to raw table ``name``; returns the load result."""
    first_by = [F.col(c) for c in POS_ORDER] if name == "laundry_system" else []
    return layer.table(name).append(batch, first_by=first_by)


def inserted_per_basename(result) -> DataFrame:
    return result.inserted.groupBy("basename").agg(F.count("*").alias("inserted"))


def _ingest_query(spark: SparkSession, folder: str, name: str, columns: Sequence[str]) -> DataFrame:
    layer = RawLayer(spark, new_work_dir(spark, "raw"))
    batch = _records_for(spark, folder, name)
    ingest(layer, name, batch)
    stored = layer.read(name)
    if stored is None:
        stored = batch.limit(0)
    return stored.select(*columns)


def ingest_pos_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Append API sales, customers, stores and machines to raw ``laundry_system``; returns the table."""
    return _ingest_query(spark, folder, "laundry_system", POS_COLUMNS)


def ingest_account_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bank 1 sheets and append their distinct rows to raw ``bank1``; returns the stored rows."""
    return _ingest_query(spark, folder, "bank1", BANK1_COLUMNS)


def ingest_bank3_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse bank 3 statement CSVs and append unseen entries to raw ``bank3``."""
    return _ingest_query(spark, folder, "bank3", landing.BANK3_COLUMNS)


def ingest_receivable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load receivable exports (HTML and partial files refused) into raw ``bank2``."""
    return _ingest_query(spark, folder, "bank2", (*landing.RECEIVABLE_COLUMNS, "last_file", "last_line"))


def ingest_card_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract card purchases from statement text into raw ``bank1_cartao``."""
    return _ingest_query(spark, folder, "bank1_cartao", statements.RECORD_COLUMNS)


def rejected_bank3_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bank 3 files refused for lacking the statement header."""
    _, rejected = landing.bank3_parse(read_table(spark, folder, LANDING_LINES))
    return rejected


def statement_warnings(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, CARD_PAGES)
    return statements.files_without_purchases(pages, statements.extract_purchases(pages))


# ------------------------------------------------------------------ replay proof


def _stopping_batch(batch: DataFrame) -> DataFrame:
    """The batch with a task failure planted on one record, as if the run was killed midway.

    Spark aborts the whole write, so the stopped run must leave no rows behind.
    """
    fail = F.col("hashid") >= "8"  # about half of all records
    return batch.withColumn(
        "payload", F.when(fail, F.raise_error(F.lit("simulated stop"))).otherwise(F.col("payload"))
    )


def _count(layer: RawLayer, name: str) -> int:
    df = layer.read(name)
    return df.count() if df is not None else 0


def _run_stopped(layer: RawLayer, name: str, batch: DataFrame) -> int:
    """Run an ingest that dies midway; returns the rows it left behind."""
    n_before = _count(layer, name)
    try:
        ingest(layer, name, _stopping_batch(batch))
    except Exception:  # the planted failure surfaces as a Spark job failure
        pass
    return _count(layer, name) - n_before


def ingest_restart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw table, then replay each ingest (once stopped midway, then in full).

    Reports rows after the first load, rows inserted by the replay (expected 0)
    and rows after the replay, per raw table.
    """
    layer = RawLayer(spark, new_work_dir(spark, "replay"))
    checkpoint_root(spark)
    rows = []
    for name in RAW_TABLES:
        # the landed input is parsed once and replayed three times
        batch = _records_for(spark, folder, name).checkpoint(eager=True)
        ingest(layer, name, batch)
        after_first = _count(layer, name)
        stopped = _run_stopped(layer, name, batch)
        resumed = ingest(layer, name, batch).inserted.count()
        rows.append((name, after_first, stopped + resumed, _count(layer, name)))
    return spark.createDataFrame(
        rows, "raw_table string, rows_after_first bigint, inserted_by_replay bigint, rows_after_replay bigint"
    )
