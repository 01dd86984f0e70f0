"""Keyed, append-only tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A written table, or an empty one of the same columns where nothing was written yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException:
        return like.limit(0)


def append_missing(spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows whose key the table at ``path`` lacks, so that a repeated run adds nothing."""
    known = stored(spark, path, rows).select(*key).distinct()
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").partitionBy(*partition_by).parquet(path)
