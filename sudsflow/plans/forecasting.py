"""Store revenue forecast for the four weeks after the data ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.operators.forecast import mean_baseline, weekday_profile_forecast
from sudsflow.plans import reports, silver

HORIZON_DAYS = 28


def daily_gross(latest_sales: DataFrame) -> DataFrame:
    rev = reports.store_daily_revenue(latest_sales)
    return rev.select(F.col("idlavanderia").alias("store"), F.col("sale_date").alias("day"), F.coalesce("gross", F.lit(0.0)).alias("value"))


def forecast(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    return weekday_profile_forecast(daily, horizon).select(
        F.col("store").alias("idlavanderia"), F.col("day").alias("forecast_date"), F.col("forecast").alias("forecast_gross")
    )


def backtest(daily: DataFrame, horizon: int = HORIZON_DAYS) -> dict[str, float]:
    """WAPE of the model and of the 28-day-mean baseline on the last ``horizon`` days."""
    last = daily.agg(F.max("day")).first()[0]
    cutoff = F.date_sub(F.lit(last), horizon)
    history = daily.where(F.col("day") <= cutoff)
    stores = history.select("store").distinct()
    actual_days = stores.select("store", F.explode(F.sequence(F.date_add(cutoff, 1), F.lit(last))).alias("day"))
    actual = actual_days.join(daily, ["store", "day"], "left").select(
        "store", "day", F.coalesce("value", F.lit(0.0)).alias("actual")
    )

    def wape(pred: DataFrame) -> float:
        j = actual.join(pred, ["store", "day"], "left").agg(
            F.sum(F.abs(F.col("actual") - F.coalesce("forecast", F.lit(0.0)))).alias("err"), F.sum("actual").alias("tot")
        ).first()
        return float(j["err"] / j["tot"]) if j["tot"] else 0.0

    return {"model": wape(weekday_profile_forecast(history, horizon)), "baseline": wape(mean_baseline(history, horizon))}


def forecast_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return forecast(daily_gross(silver.silver_sales_latest(spark, folder)))
