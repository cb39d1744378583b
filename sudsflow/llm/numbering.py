"""Numbers that tell rows apart, also those that are equal or have no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.session import new_work_dir


def numbered_rows(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a unique number in column ``name``.

    They are written once, so that every later read finds the same numbers.
    """
    path = f"{new_work_dir(rows.sparkSession, 'numbered')}/rows"
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
