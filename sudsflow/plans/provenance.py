"""Where each ledger entry comes from: the files and rows of the bank statements that hold it.

The ledger keeps equal statement rows once. Here every row keeps its place, so an accountant finds the
proof of an entry, and equal transactions of one file, which the ledger may have merged, stand out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.plans import gold, silver
from sudsflow.plans import raw as rawjobs
from sudsflow.session import checkpoint_root
from sudsflow.sources import landing
from sudsflow.sources.tables import ACCOUNT_SHEETS, LANDING_LINES, read_table

PLACE = ("file_name", "row_no")


def placed_entries(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """``(ds_banco, file_name, row_no, cd_transacao)`` for each statement row that gives a ledger entry."""
    bank3_rows, _ = landing.bank3_parse(lines)
    entries = gold.ledger_entries(
        silver.bank1(rawjobs.bank1_rows(sheets), keep=PLACE),
        silver.bank3(bank3_rows.withColumnRenamed("line_no", "row_no"), keep=PLACE),
        keep=PLACE,
    )
    return entries.select("ds_banco", "file_name", F.col("row_no").cast("bigint").alias("row_no"), "cd_transacao")


def ledger_provenance(placed: DataFrame) -> DataFrame:
    """Add how many rows of the file and how many files of the bank hold the same entry.

    The counts are joined back, not taken in a window, since one entry may fill a large part of all rows.
    """
    entry = ["ds_banco", "cd_transacao"]
    per_file = placed.groupBy(*entry, "file_name").agg(F.count("*").alias("rows_in_file"))
    per_bank = per_file.groupBy(*entry).agg(F.count("*").alias("files"))
    return placed.join(per_file, [*entry, "file_name"]).join(per_bank, entry).select("ds_banco", *PLACE, "cd_transacao", "rows_in_file", "files")


def ledger_provenance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows of the ledger entries of a data folder."""
    checkpoint_root(spark)
    # the statements are parsed once, for the rows and both counts
    return ledger_provenance(placed_entries(read_table(spark, folder, ACCOUNT_SHEETS), read_table(spark, folder, LANDING_LINES)).checkpoint(eager=True))
