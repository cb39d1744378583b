"""Runs of consecutive events of one kind, without sorting a whole group in one task.

The events between two breaks have the same number of breaks before them in their group. That number
is the count within the event's day plus the breaks of all earlier days, so only one day of a group
is ever sorted together, and a run over several days still gets one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def breaks_before(events: DataFrame, group: str, time: str, order: Sequence[str], is_break: Column, name: str = "streak") -> DataFrame:
    """Add the number of breaks that come before each event in its group, ordered by ``order``.

    ``time`` is the first of the columns to order by. A break has the number of the events that it ends.
    """
    marked = events.withColumn("_day", F.to_date(time)).withColumn("_break", is_break.cast("bigint"))
    days = marked.groupBy(group, "_day").agg(F.sum("_break").alias("_breaks"))
    earlier = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(group, "_day", F.coalesce(F.sum("_breaks").over(earlier), F.lit(0)).alias("_earlier"))
    today = Window.partitionBy(group, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = marked.withColumn("_today", F.coalesce(F.sum("_break").over(today), F.lit(0)))
    return counted.join(days, [group, "_day"]).withColumn(name, F.col("_earlier") + F.col("_today")).drop("_day", "_break", "_earlier", "_today")
