"""Every rejected input row of a run in one shape: table, key values and reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.dates import date_error
from barvault.functions.instants import instant_error, zone_is_known
from barvault.operators.bars import reply_succeeded
from barvault.operators.migration import validate_listings


def _rejected(df: DataFrame, table: str, key: list[str], reason: Column) -> DataFrame:
    """Rejected rows, each as often as it came in."""
    return (df.select(F.lit(table).alias("table_name"), F.array(*[F.col(k).cast("string") for k in key]).alias("row_key"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def quarantine_report(replies: dict[str, DataFrame], reports: DataFrame, exports: DataFrame, listings: DataFrame) -> DataFrame:
    """Failed provider replies (by table name), reports without a usable time, exports without a date, unsafe listings."""
    failed = F.when(~reply_succeeded(F.col("code"), F.col("data")), "failed_reply")
    zone, time = F.col("event_timezone"), F.col("event_time")
    untimed = F.when(time.isNotNull() & instant_error(time, zone).isNotNull(), F.when(zone_is_known(zone), "bad_time").otherwise("unknown_zone"))
    parts = [_rejected(df, name, ["reply_id"], failed) for name, df in replies.items()]
    parts += [_rejected(reports, "event_reports", ["report_id"], untimed),
              _rejected(exports, "broker_positions", ["account_name", "ts_code", "as_of_date"], F.when(date_error(F.col("as_of_date")).isNotNull(), "bad_date")),
              _rejected(validate_listings(listings), "stock_listings", ["ts_code"], F.col("reason"))]
    return reduce(DataFrame.unionByName, parts)
