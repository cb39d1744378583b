"""Schema conformance: bring frames to a declared schema before they are stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str, strict: bool = False) -> DataFrame:
    """Select the declared columns in order, cast to their types; absent columns become typed NULLs.

    Casts are ``try_cast`` unless ``strict``; extra columns are dropped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType) if strict else F.col(f.name).try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames whose columns differ: columns aligned by name, gaps filled with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
