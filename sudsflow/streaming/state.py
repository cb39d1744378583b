"""Replay-safe state tables for ``foreachBatch`` sinks.

Every write of a micro-batch is tagged with ``(batch_id, attempt)``; after all
writes of the batch succeed a commit row for that pair is appended.  Readers
only see rows whose ``(batch_id, attempt)`` is committed, so a batch that died
halfway leaves nothing visible and its re-run (a new attempt) is counted once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass
class StateStore:
    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def committed(self) -> DataFrame | None:
        return self._read("_commits")

    def is_committed(self, batch_id: int) -> bool:
        commits = self.committed()
        return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()

    def begin(self, batch_id: int) -> "BatchWriter":
        return BatchWriter(self, batch_id, uuid.uuid4().hex)

    def read(self, name: str) -> DataFrame | None:
        """Committed rows of a state table (without the tagging columns)."""
        df = self._read(name)
        commits = self.committed()
        if df is None or commits is None:
            return None
        return df.join(commits, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


@dataclass
class BatchWriter:
    store: StateStore
    batch_id: int
    attempt: str

    def append(self, name: str, df: DataFrame) -> None:
        tagged = df.withColumn("batch_id", F.lit(self.batch_id).cast("bigint")).withColumn("attempt", F.lit(self.attempt))
        tagged.write.mode("append").parquet(f"{self.store.root}/{name}")

    def commit(self) -> None:
        spark = self.store.spark
        row = spark.createDataFrame([(self.batch_id, self.attempt)], "batch_id bigint, attempt string")
        row.write.mode("append").parquet(f"{self.store.root}/_commits")
