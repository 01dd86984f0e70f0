"""Positions over range-partitioned rows against plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barvault.operators.ranking import with_positions


def test_positions_equal_sorted_order_in_large_small_and_null_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(50)]), i) for i in range(3000)] + [("c", 1, -1)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    out = with_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], ["g"]).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected.update({r[2]: i for i, r in enumerate(ordered)})
    assert {r.id: r.position for r in out} == expected and len(out) == len(rows)
    by_row = sorted(out, key=lambda r: r.row_id)
    assert [r.g for r in by_row] == sorted((r[0] for r in rows), key=lambda g: (g is not None, g))


def test_positions_of_the_whole_table_and_of_an_empty_one(spark):
    df = spark.range(100).withColumn("v", F.col("id") * 37 % 100)
    assert {r.v: r.position for r in with_positions(df, [F.col("v").asc()]).collect()} == {i: i for i in range(100)}
    assert with_positions(df.where("v < 0"), [F.col("v").asc()]).count() == 0
