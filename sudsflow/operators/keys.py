"""Surrogate keys numbered 1..n in a sort order, without a single-partition window.

The members are range-partitioned and sorted on the order columns, each row is
given its position inside its partition, and per-partition row counts (one row
per partition) are turned into offsets.  The sorted, indexed data is
checkpointed first so that the numbering cannot change if a stage is
recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsflow.session import checkpoint_root


def ordered_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must make rows distinct)."""
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = parts.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    indexed = indexed.checkpoint(eager=True)
    sizes = indexed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a global window over it is tiny
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keyed = indexed.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    key = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int")
    return keyed.withColumn(name, key).drop("_part", "_mono", "_first", "_offset", "_n")
