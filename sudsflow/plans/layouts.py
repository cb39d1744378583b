"""Receivables stored through a change of the acquirer's export layout.

The acquirer added two discount columns to its exports. Files of both layouts go to one raw table, each
with the columns that it has: Parquet files of the old layout stay as they are, and reading merges the
schemas. A record exported again in the new layout takes the place of its old form when the table is read, so
nothing stored is rewritten, and files may come again, or late, in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.hashing import sha256_hex
from sudsflow.operators.raw_store import RawTable
from sudsflow.operators.schemas import conform
from sudsflow.sources import landing

ADDED_COLUMNS = ("desconto_de_antecipacao", "desconto_unificado")
SHARED_COLUMNS = tuple(c for c in landing.RECEIVABLE_COLUMNS if c not in ADDED_COLUMNS)
LAYOUTS = {"old": SHARED_COLUMNS, "new": landing.RECEIVABLE_COLUMNS}
CURRENT_SCHEMA = ", ".join(f"{c} string" for c in (*landing.RECEIVABLE_COLUMNS, "layout", "shared_hash"))


def _hash_of(columns: tuple[str, ...]) -> Column:
    """Hash of the exact texts; a NULL differs from every text."""
    return sha256_hex(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


@dataclass
class LayeredReceivables:
    """The raw receivables of both layouts below one path."""

    spark: SparkSession
    path: str

    def table(self) -> RawTable:
        return RawTable(self.spark, self.path, key=("layout", "hashid"), partition_by=("layout",))

    def load(self, lines: DataFrame) -> int:
        """Append the records of landed files that are not stored yet; returns how many.

        A file has the new layout if its header names one of the added columns. The old
        layout is written first; a load that stops between the two is completed by its repetition.
        """
        layouts = landing.receivable_headers(lines).select("file_name", F.arrays_overlap("names", F.array(*map(F.lit, ADDED_COLUMNS))).alias("is_new"))
        records = landing.receivable_records(lines).join(layouts, "file_name")
        inserted = 0
        for layout, columns in LAYOUTS.items():
            own = records.where(F.col("is_new") == (layout == "new"))
            batch = own.select(F.lit(layout).alias("layout"), _hash_of(columns).alias("hashid"), _hash_of(SHARED_COLUMNS).alias("shared_hash"), *columns)
            inserted += self.table().append(batch).inserted.count()
        return inserted

    def read(self) -> DataFrame:
        """Distinct records with all columns; those of the old layout only where no new one equals them."""
        stored = self.table().stored(all_columns=True)
        stored = self.spark.createDataFrame([], CURRENT_SCHEMA) if stored is None else conform(stored, CURRENT_SCHEMA)
        new = stored.where(F.col("layout") == "new")
        old = stored.where(F.col("layout") == "old").join(new.select("shared_hash"), "shared_hash", "left_anti")
        return new.unionByName(old).drop("shared_hash")
