"""Change history with validity intervals (slowly changing dimension, type 2).

Snapshots of an entity are ordered per key; a snapshot opens a new version when
it is the first or differs from the previous snapshot in a tracked field
(NULL equals NULL).  Each version is valid from its snapshot time until the next
version starts.  Merging new snapshots into an existing history recomputes only
the keys that received snapshots, so replaced versions get closed and untouched
keys are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(
    snapshots: DataFrame, key: str, time_col: str, tracked: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """``(key, valid_from, valid_to, is_current, tracked...)`` from snapshots."""
    cols = [key, time_col, *tie_breakers, *tracked]
    snaps = snapshots.select(*cols).dropDuplicates([key, time_col, *tie_breakers, *tracked])
    order = [F.col(time_col), *[F.col(t) for t in tie_breakers], *[F.col(t) for t in tracked]]
    per_key = Window.partitionBy(key).orderBy(*order)
    state = F.struct(*[F.col(t) for t in tracked])
    previous = F.lag(state).over(per_key)
    changed = previous.isNull() | ~_null_safe_equal(previous, state, tracked)
    opened = snaps.withColumn("_opens", changed).where("_opens")
    # versions with the same start time collapse to the last snapshot at that time
    opened = opened.withColumn("_last_at_time", F.row_number().over(
        Window.partitionBy(key, time_col).orderBy(*[F.col(t).desc() for t in tie_breakers], *[F.col(t).desc_nulls_first() for t in tracked])
    )).where(F.col("_last_at_time") == 1)
    next_start = F.lead(F.col(time_col)).over(Window.partitionBy(key).orderBy(time_col))
    out = opened.select(
        F.col(key),
        F.col(time_col).alias("valid_from"),
        next_start.alias("valid_to"),
        *[F.col(t) for t in tracked],
    )
    return out.withColumn("is_current", F.col("valid_to").isNull()).select(
        key, "valid_from", "valid_to", "is_current", *tracked
    )


def _null_safe_equal(a: Column, b: Column, fields: Sequence[str]) -> Column:
    eq = F.lit(True)
    for f in fields:
        eq = eq & a[f].eqNullSafe(b[f])
    return eq


def merge_history(history: DataFrame, snapshots: DataFrame, key: str, time_col: str, tracked: Sequence[str]) -> DataFrame:
    """Merge new snapshots into a history table; returns the full new history.

    Existing versions of the touched keys are replayed as snapshots at their
    ``valid_from`` together with the new snapshots, so version boundaries stay
    where they were and a changed snapshot closes the version before it.
    """
    touched = snapshots.select(key).distinct()
    keep = history.join(touched, key, "left_anti")
    old = history.join(touched, key, "left_semi").select(
        key, F.col("valid_from").alias(time_col), *tracked
    )
    new = snapshots.select(key, time_col, *tracked)
    rebuilt = versions(old.unionByName(new), key, time_col, tracked)
    return keep.unionByName(rebuilt)
