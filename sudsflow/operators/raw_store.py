"""Append-only raw tables with idempotent appends.

A raw table is a Parquet folder of envelopes keyed by a content hash.  An append
keeps the first copy of each key within the batch, skips keys already stored
(a left anti join that reads only the key columns), and writes the rest with a
``load_id`` so the rows of each load can be counted afterwards.  Replaying a
batch therefore inserts nothing, and a load interrupted before its commit leaves
no rows behind (Spark's file commit protocol publishes a job's files together).

A table may also carry *version* columns: a stored key is then superseded when
the same key arrives with a greater version, and :meth:`RawTable.read` returns
only the newest row per key (merge on read).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sudsflow.operators.versions import earliest_per_key, latest_per_key

#: What Spark says of a folder that is missing or holds no finished file; any other error is one.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass
class AppendResult:
    load_id: str
    inserted: DataFrame  # rows written by this load


@dataclass
class RawTable:
    spark: SparkSession
    path: str
    key: Sequence[str]
    partition_by: Sequence[str] = field(default_factory=tuple)
    version: Sequence[str] = field(default_factory=tuple)

    def stored(self, all_columns: bool = False) -> DataFrame | None:
        """Every physical row, or None while the table has never been written.

        With ``all_columns``, files written with different columns are aligned by name.
        """
        try:
            return self.spark.read.option("mergeSchema", all_columns).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in NOT_WRITTEN:
                return None
            raise

    def read(self) -> DataFrame | None:
        df = self.stored()
        if df is None or not self.version:
            return df
        return latest_per_key(df, list(self.key), list(self.version))

    def append(
        self, batch: DataFrame, first_by: Sequence[Column | str] = (), load_id: str | None = None
    ) -> AppendResult:
        """Append the rows of ``batch`` whose key is not stored yet.

        ``first_by`` orders copies of one key inside the batch; the earliest wins.
        For versioned tables the newest version of each key wins instead, and a
        stored key is replaced only by a strictly newer version.  A caller that
        replays loads (a stream re-running a micro-batch) passes a stable
        ``load_id`` so the rows of an earlier attempt can be told apart.
        """
        keys = list(self.key)
        if self.version:
            batch = latest_per_key(batch, keys, list(self.version), ties=False)
        else:
            # rows with the same hash hold the same record
            batch = earliest_per_key(batch, keys, list(first_by) or [F.lit(0)], ties=False)
        stored = self.stored()
        if stored is not None:
            if self.version:
                newest = stored.groupBy(*keys).agg(
                    F.max(F.struct(*self.version)).alias("_stored_version")
                )
                batch = (
                    batch.join(newest, keys, "left")
                    .where(
                        F.col("_stored_version").isNull()
                        | (F.struct(*self.version) > F.col("_stored_version"))
                    )
                    .drop("_stored_version")
                )
            else:
                stored_keys = stored.select(*keys)
                parts = [c for c in self.partition_by if c in keys]
                if parts:
                    # only partitions the batch touches: lets dynamic partition pruning skip the rest
                    stored_keys = stored_keys.join(batch.select(*parts).distinct(), parts, "left_semi")
                batch = batch.join(stored_keys, keys, "left_anti")
        load_id = load_id or uuid.uuid4().hex
        out = batch.withColumn("load_id", F.lit(load_id)).withColumn("loaded_at", F.localtimestamp())
        writer = out.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)
        # a partitioned table has no file before its first row
        stored = self.stored()
        return AppendResult(load_id, out.limit(0) if stored is None else stored.where(F.col("load_id") == load_id))

    def has_rows(self) -> bool:
        df = self.stored()
        return df is not None and not df.isEmpty()
