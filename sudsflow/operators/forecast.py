"""Daily revenue forecast per store: a recent level times a weekday profile.

For each store the history is completed with zero-revenue days.  The level is
the mean (by default) of the last ``level_days``, so the forecasts add up to the
revenue to expect; the median would be zero for stores that sell on few days.  An optional weekday profile (each weekday's mean over the last
``profile_weeks`` weeks relative to the mean of that span) is pulled towards 1
by ``weekday_weight``; backtests on the sales history found no weekday effect
worth its noise, so it is off by default.  Every step is a grouped aggregate
per store, so stores are forecast in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_days(daily: DataFrame, last_date: Column) -> DataFrame:
    """``(store, day, value)`` with every day from the store's first day to ``last_date``, gaps as 0."""
    spans = daily.groupBy("store").agg(F.min("day").alias("first"))
    days = spans.select("store", F.explode(F.sequence(F.col("first"), last_date)).alias("day"))
    return days.join(daily, ["store", "day"], "left").select("store", "day", F.coalesce("value", F.lit(0.0)).alias("value"))


def weekday_profile_forecast(
    daily: DataFrame,
    horizon: int = 28,
    level_days: int = 182,
    statistic: str = "mean",
    profile_weeks: int = 8,
    weekday_weight: float = 0.0,
) -> DataFrame:
    """``(store, day, forecast)`` for the ``horizon`` days after the last day in ``daily``."""
    last_date = F.lit(daily.agg(F.max("day")).first()[0])
    full = complete_days(daily, last_date)
    age = F.datediff(last_date, F.col("day"))
    recent = F.when(age < level_days, F.col("value"))
    level = F.percentile_approx(recent, 0.5, 10000) if statistic == "median" else F.avg(recent)
    span = profile_weeks * 7
    per_store = full.groupBy("store").agg(
        level.cast("double").alias("level"), F.avg(F.when(age < span, F.col("value"))).alias("span_mean")
    )
    per_weekday = full.where(age < span).groupBy("store", F.weekday("day").alias("wd")).agg(F.avg("value").alias("wd_mean"))
    factor = F.when(F.col("span_mean") > 0, F.col("wd_mean") / F.col("span_mean")).otherwise(F.lit(1.0))
    profile = per_weekday.join(per_store, "store").select(
        "store", "wd", "level", (F.lit(1.0) + F.lit(weekday_weight) * (factor - F.lit(1.0))).alias("factor")
    )
    future = per_store.select(
        "store", F.explode(F.sequence(F.date_add(last_date, 1), F.date_add(last_date, horizon))).alias("day")
    ).withColumn("wd", F.weekday("day"))
    return future.join(profile, ["store", "wd"], "left").select(
        "store",
        "day",
        F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0))).alias(
            "forecast"
        ),
    )


def mean_baseline(daily: DataFrame, horizon: int = 28, level_days: int = 28) -> DataFrame:
    """Each store's mean of its last ``level_days`` repeated over the horizon."""
    return weekday_profile_forecast(daily, horizon, level_days, statistic="mean")
