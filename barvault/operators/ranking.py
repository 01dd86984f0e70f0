"""Number the rows of a sorted table without gathering a group, or the table, in one task.

Rows are range-partitioned by their order and sorted inside each slice; the
sorted rows are written once. Each slice then needs only the count of rows
before it, which comes from one small row per group and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.session import fresh_folder

SLICE_BITS = 33  # monotonically_increasing_id keeps the partition number above this bit.


def with_positions(df: DataFrame, order: list[Column], group: list[str] | None = None,
                   position: str = "position", row_id: str = "row_id") -> DataFrame:
    """Add ``position``: the 0-based place of each row in ``order`` inside its group.

    Groups compare with NULL equal to NULL and sort ascending, NULL first; without
    ``group`` the whole table is one group. Rows equal in ``order`` get different
    positions in an arbitrary but stored order, so name a full order for a
    repeatable result. ``row_id`` also rises in order over the whole table, and
    rows of one sorted slice have consecutive values.
    """
    group = group or []
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(row_id, F.monotonically_increasing_id()))
    path = fresh_folder(df.sparkSession, "sorted")
    ranged.write.parquet(path)
    rows = (df.sparkSession.read.schema(ranged.schema).parquet(path)
            .withColumn("__slice", F.shiftright(row_id, SLICE_BITS)))
    runs = (rows.groupBy(*group, "__slice").agg(F.min(row_id).alias("first"), F.count(F.lit(1)).alias("n"))
            .groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("__slice", "first", "n"))).alias("runs")))
    before = F.transform("runs", lambda r, i: F.struct(
        r["__slice"].alias("of_slice"), r["first"].alias("first"),
        F.aggregate(F.slice("runs", F.lit(1), i), F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("before")))
    starts = runs.select(*[F.col(g).alias(f"__of_{g}") for g in group], F.inline(before))
    same = F.col("__slice") == F.col("of_slice")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    return (rows.join(starts, same)
            .select(*df.columns, (F.col(row_id) - F.col("first") + F.col("before")).alias(position), row_id))
