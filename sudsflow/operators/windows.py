"""Extraction windows over a table of sources, computed with ``sequence``.

Date ranges split into inclusive windows of ``interval_days``, each starting the
day after the previous one ends, the last clipped.  Timestamp ranges follow the
point-of-sale API's paging rule: starts advance by 89 days plus one second, each
end is ``min(start + 89 days, range end)`` pushed to 23:59:59.999999 of its day,
so neighbouring windows overlap.  An empty range (start after end) gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

API_WINDOW_DAYS = 89


def date_windows(ranges: DataFrame, interval_days: int = 150) -> DataFrame:
    """``(source, start date, end date)`` -> ``(source, window_no, window_start, window_end)``."""
    step = F.expr(f"INTERVAL {interval_days} DAYS")
    starts = F.when(
        F.col("start") <= F.col("end"), F.sequence(F.col("start"), F.col("end"), step)
    ).otherwise(F.array().cast("array<date>"))
    exploded = ranges.select("source", "end", F.posexplode(starts).alias("i", "ws"))
    we = F.least(F.date_add("ws", interval_days - 1), F.col("end"))
    return exploded.select(
        "source",
        (F.col("i") + 1).cast("int").alias("window_no"),
        F.col("ws").cast("timestamp_ntz").alias("window_start"),
        we.cast("timestamp_ntz").alias("window_end"),
    )


def timestamp_windows(ranges: DataFrame) -> DataFrame:
    """``(source, start ts, end ts)`` -> overlapping API request windows."""
    step = F.expr(f"INTERVAL '{API_WINDOW_DAYS} 00:00:01' DAY TO SECOND")
    starts = F.when(
        F.col("start") <= F.col("end"), F.sequence(F.col("start"), F.col("end"), step)
    ).otherwise(F.array().cast("array<timestamp_ntz>"))
    exploded = ranges.select("source", "end", F.posexplode(starts).alias("i", "ws"))
    reach = F.least(F.col("ws") + F.expr(f"INTERVAL {API_WINDOW_DAYS} DAYS"), F.col("end"))
    end_of_day = F.to_date(reach).cast("timestamp_ntz") + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")
    return exploded.select(
        "source",
        (F.col("i") + 1).cast("int").alias("window_no"),
        F.col("ws").cast("timestamp_ntz").alias("window_start"),
        end_of_day.cast("timestamp_ntz").alias("window_end"),
    )
