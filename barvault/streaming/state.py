"""Versioned state tables for ``foreachBatch`` sinks, committed through a small log.

Plain Parquet has no MERGE and no multi-table commit, so each micro-batch
writes the new version of its state tables into a fresh attempt folder and
then appends one row to a commit log. Readers take the newest committed
version only. A batch replayed after a crash finds its epoch in the log and is
skipped, and an attempt that crashed before committing is simply ignored, so a
restart neither loses nor double-applies a batch. Tables that only grow are
shared by all batches, and each batch appends its part to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("epoch long, attempt string").parquet(self.log_path)
        except AnalysisException:
            return None

    def committed(self, epoch: int) -> bool:
        log = self._log()
        return log is not None and bool(log.filter(F.col("epoch") == epoch).take(1))

    def latest_attempt(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.col("epoch").desc()).limit(1).collect()
        return rows[0]["attempt"] if rows else None

    def read(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        attempt = self.latest_attempt()
        if attempt is None:
            return default
        return self.spark.read.parquet(f"{self.root}/{attempt}/{table}")

    def attempts(self, running: str | None = None) -> DataFrame:
        """The ``batch`` names of every committed attempt, and of the running one."""
        own = self.spark.range(0 if running is None else 1).select(F.lit(running).cast("string").alias("batch"))
        log = self._log()
        return own if log is None else own.unionByName(log.select(F.col("attempt").alias("batch")))

    def new_attempt(self, epoch: int) -> str:
        return f"v{epoch:012d}-{uuid.uuid4().hex[:8]}"

    def write(self, attempt: str, table: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{attempt}/{table}")

    def part_path(self, attempt: str, table: str) -> str:
        return f"{self.root}/{table}/batch={attempt}"

    def append(self, attempt: str, table: str, df: DataFrame) -> None:
        """Add a batch's part to a table that all batches share."""
        df.write.mode("errorifexists").parquet(self.part_path(attempt, table))

    def parts(self, table: str, columns: StructType | str) -> DataFrame:
        """``columns`` and ``batch`` of every committed part of a shared table."""
        rows = self.spark.read.schema(columns).parquet(f"{self.root}/{table}")
        return rows.join(F.broadcast(self.attempts()), "batch", "left_semi")

    def commit(self, epoch: int, attempt: str) -> None:
        (self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string")
         .coalesce(1).write.mode("append").parquet(self.log_path))
