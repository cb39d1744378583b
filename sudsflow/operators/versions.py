"""Pick one version per key without a per-key window.

``groupBy(key).agg(max_by(...))`` is used instead of ``row_number()`` over a
window: the aggregate is combined map-side, so a hot key (a store with a third
of all rows, the NULL key) is reduced before the shuffle instead of landing
whole in one task.

Where rows that are equal in key and order are equal altogether, as copies of one hashed
record are, ``ties=False`` spares the aggregate a second copy of each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], newest: bool, ties: bool = True) -> DataFrame:
    cols = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # every column joins the order as a final tie-breaker, so the choice is deterministic
    tie = [F.col(c) for c in cols if ties and c not in keys and dict(df.dtypes)[c] != "map<string,string>"]
    row = F.struct(*[F.col(c) for c in cols if c not in keys])
    ordering = F.struct(*order_cols, *tie)
    agg = F.max_by(row, ordering) if newest else F.min_by(row, ordering)
    return df.groupBy(*keys).agg(agg.alias("_v")).select(*keys, "_v.*").select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ties: bool = True) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL fields order first, so lose)."""
    return _pick(df, keys, order, newest=True, ties=ties)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ties: bool = True) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULL fields order first, so win)."""
    return _pick(df, keys, order, newest=False, ties=ties)


def nulls_greatest(c: Column | str) -> list[Column]:
    """Order terms that rank NULL above every value (descending order, NULL first)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]
