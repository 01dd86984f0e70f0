"""Fold dated broker exports into the stored positions, keeping stored ids and closed history.

An export lists what an account held on a date. The exports of an account would
apply one after another, but no state is passed along: for every holding, windows
over its own few dates tell where it was sold in between, and each unbroken stretch
is one position. A stored open position is simply the first date of its holding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.operators.identities import resolve_instruments
from barvault.operators.portfolio import normalised_exports

HOLDING = ["account_name", "instrument_uid"]
VALUES = ["quantity", "avg_cost", "currency_code", "source"]
POSITION_COLUMNS = ["position_id", *HOLDING, "quantity", "avg_cost", "currency_code", "as_of_date", "source", "status", "created_at", "updated_at"]


def resolved_exports(exports: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Export rows with a valid date ``d``, and the instrument their code named on it (or the status why none)."""
    rows = normalised_exports(exports).drop("status")
    return resolve_instruments(rows, identifiers, "d")


def _kept_open(stored: DataFrame) -> DataFrame:
    """Open rows with ``stays``: of several for one holding only the newest, then greatest id."""
    newest = Window.partitionBy(*HOLDING).orderBy(F.col("as_of_date").desc(), F.col("position_id").desc_nulls_last())
    return stored.filter(F.col("status") == "OPEN").withColumn("stays", F.row_number().over(newest) == 1)


def merge_positions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored positions after all exports newer than each account's stored ones.

    ``rows`` come from ``resolved_exports``. A quantity above 0 holds or opens a
    position. A position missing from a later export was sold and closes with its last
    values; where an export has a code without an instrument, absence proves nothing,
    and only an exported quantity of 0 closes. Opened positions have no id yet.
    """
    synced = stored.groupBy("account_name").agg(F.max("as_of_date").alias("synced"))
    new = rows.join(synced, "account_name", "left").filter(F.col("synced").isNull() | (F.col("d") > F.col("synced")))
    # One row per account and date: whole exports so far, this one included, and in total.
    per_account = Window.partitionBy("account_name")
    exports = (new.groupBy("account_name", "d").agg(F.min(F.col("status") == "resolved").cast("int").alias("whole"))
               .withColumn("whole_so_far", F.sum("whole").over(per_account.orderBy("d"))))
    held = (new.filter(F.col("status") == "resolved").groupBy(*HOLDING, "d")
            .agg(F.max(F.struct("received_at", *VALUES)).alias("v")).select(*HOLDING, "d", "v.*")
            .filter(F.col("quantity") >= 0).join(exports, ["account_name", "d"])
            .withColumns({"position_id": F.lit(None).cast("long"), "created_at": F.col("received_at")}))
    open_rows = _kept_open(stored)
    earlier = open_rows.filter("stays").select(
        *HOLDING, F.col("as_of_date").alias("d"), F.col("updated_at").alias("received_at"), *VALUES, F.lit(0).alias("whole"),
        F.lit(0).cast("long").alias("whole_so_far"), "position_id", "created_at", F.lit(True).alias("was_open"))
    totals = exports.groupBy("account_name").agg(F.sum("whole").alias("all_whole"))
    dates = earlier.unionByName(held, allowMissingColumns=True).join(totals, "account_name", "left")

    by_date = Window.partitionBy(*HOLDING).orderBy("d")
    # A stored open row counts as held whatever its quantity says.
    sold = (F.col("quantity") == 0) & F.col("was_open").isNull()
    dates = (dates.withColumn("sales", F.count_if(sold).over(by_date)).withColumn("all_sales", F.count_if(sold).over(Window.partitionBy(*HOLDING)))
             .filter(~sold))
    sold_before = ((F.col("whole_so_far") - F.col("whole") > F.lag("whole_so_far").over(by_date)) | (F.col("sales") > F.lag("sales").over(by_date)))
    sold_after = (F.coalesce("all_whole", F.lit(0)) > F.col("whole_so_far")) | (F.col("all_sales") > F.col("sales"))
    dates = (dates.withColumn("reopened", F.coalesce(sold_before, F.lit(False)))
             .withColumn("stretch", F.count_if("reopened").over(by_date))
             .withColumn("closed", F.coalesce(F.lead("reopened").over(by_date), sold_after)))
    stretches = (dates.groupBy(*HOLDING, "stretch")
                 .agg(F.max_by(F.struct("d", *VALUES, "closed", "received_at"), "d").alias("last"), F.max("position_id").alias("position_id"),
                      F.min("created_at").alias("created_at"))
                 .select("position_id", *HOLDING, *[F.col(f"last.{c}").alias(c) for c in VALUES], F.col("last.d").alias("as_of_date"),
                         F.when(F.col("last.closed"), "CLOSED").otherwise("OPEN").alias("status"), "created_at",
                         F.col("last.received_at").alias("updated_at")))
    untouched = stored.filter(~F.col("status").eqNullSafe("OPEN"))
    surplus = open_rows.filter(~F.col("stays")).withColumn("status", F.lit("CLOSED"))
    return (stretches.select(*POSITION_COLUMNS).unionByName(untouched.select(*POSITION_COLUMNS))
            .unionByName(surplus.select(*POSITION_COLUMNS)))
