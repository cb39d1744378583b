"""How reported monthly revenue changes while late and revised sales arrive.

A report of a month counts each sale as it was stored when the month ended. Between two reports only
few sales change, so the changes are added up, not the sales of every report: a new version gives its
amount to the month of its sale and takes back what the version before it gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsflow.operators.versions import latest_per_key
from sudsflow.plans import raw as rawjobs
from sudsflow.session import checkpoint_root
from sudsflow.sources.pos import typed_sales

SUCCESS = "SUCESSO"
CELL = ("idlavanderia", "sale_month")


def sale_versions(raw_pos: DataFrame) -> DataFrame:
    """Every stored version of a sale: its store, month, count and revenue, and the month that stored it."""
    order = list(rawjobs.POS_ORDER)
    typed = typed_sales(rawjobs.raw_entity(raw_pos, "vendas"), keep=tuple(order))
    counted = F.col("status").eqNullSafe(SUCCESS)
    return typed.where("idvenda is not null and idlavanderia is not null and data is not null").select(
        "idvenda",
        "idlavanderia",
        F.trunc("data", "month").alias("sale_month"),
        F.trunc("timestampextraction", "month").alias("report_month"),
        counted.cast("bigint").alias("sales"),
        F.when(counted, F.coalesce(F.col("valor").try_cast("decimal(18,2)"), F.lit(0))).otherwise(0).cast("decimal(18,2)").alias("revenue"),
        *order,
    )


def revenue_restatements(versions: DataFrame) -> DataFrame:
    """Sales and revenue of each store and month in every month-end report since its first version."""
    order = list(rawjobs.POS_ORDER)
    # at most one version of a sale for each month is left for the window
    at_month_end = latest_per_key(versions, ["idvenda", "report_month"], order).drop(*order)
    given = at_month_end.select("idvenda", "report_month", F.struct(*CELL, "sales", "revenue").alias("given"))
    before = F.lag("given").over(Window.partitionBy("idvenda").orderBy("report_month"))
    taken = F.struct(*(F.col(f"before.{c}").alias(c) for c in CELL), (-F.col("before.sales")).alias("sales"), (-F.col("before.revenue")).alias("revenue"))
    moves = given.withColumn("before", before).select("report_month", F.inline(F.array("given", taken))).where("idlavanderia is not null")
    changes = moves.groupBy(*CELL, "report_month").agg(F.sum("sales").alias("more"), F.sum("revenue").alias("change"))

    last = F.lit(versions.agg(F.max("report_month")).first()[0]).cast("date")
    firsts = versions.groupBy(*CELL).agg(F.min("report_month").alias("first"))
    reports = firsts.select(*CELL, F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    so_far = Window.partitionBy(*CELL).orderBy("report_month")
    return reports.join(changes, [*CELL, "report_month"], "left").select(
        *CELL,
        "report_month",
        F.coalesce(F.sum("more").over(so_far), F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce("change", F.lit(0)).cast("decimal(18,2)").alias("change"),
    )


def revenue_restatements_query(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end reports of revenue over the point-of-sale records of a data folder."""
    checkpoint_root(spark)
    # the payloads are parsed once, for the reports and for the months that they cover
    return revenue_restatements(sale_versions(rawjobs.pos_raw(spark, folder)).checkpoint(eager=True))
