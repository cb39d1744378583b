"""Access to the landed tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POS_SALES = "pos_sales"
POS_CUSTOMERS = "pos_customers"
POS_CATALOG = "pos_catalog"
LANDING_LINES = "landing_lines"
ACCOUNT_SHEETS = "account_sheets"
CARD_PAGES = "card_pages"
REPORT_MAILS = "report_mails"
DOWNLOAD_FILES = "download_files"
CATEGORY_RULES = "category_rules"
CATEGORY_OVERRIDES = "category_overrides"
CATEGORY_TAXONOMY = "category_taxonomy"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; selects downstream prune the columns read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
