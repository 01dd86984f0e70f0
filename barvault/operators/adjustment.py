"""Adjusted price series: stored prices scaled by the cumulative factors that the provider sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.functions.dates import parse_date
from barvault.operators.bars import decode_items, has_key

PRICES = ["open", "high", "low", "close"]
FACTOR_API = "adj_factor"


def latest_factors(replies: DataFrame) -> DataFrame:
    """The factor sent last for each code and date; NULL where that one is no number above 0."""
    items = has_key(decode_items(replies.filter(F.col("api_name") == FACTOR_API), ["adj_factor"]))
    last = (items.withColumn("trade_date", parse_date(F.col("trade_date"))).filter(F.col("trade_date").isNotNull())
            .groupBy("ts_code", "trade_date").agg(F.max(F.struct("received_at", "reply_id", "item_pos", "adj_factor")).alias("v")))
    return last.select("ts_code", "trade_date", F.when(F.col("v.adj_factor") > 0, F.col("v.adj_factor")).alias("factor"))


def with_factors(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Canonical bars with the usable factor of their own code and date, or NULL; none is carried over from other days."""
    return bars.select("ts_code", "trade_date", *PRICES).join(factors, ["ts_code", "trade_date"], "left")


def adjust_prices(factored: DataFrame) -> DataFrame:
    """Two series per code: BWD (price times factor) and FWD (the same, scaled so that the latest price stays as it is)."""
    usable = factored.filter(F.col("factor").isNotNull())
    latest = F.max_by("factor", "trade_date").over(Window.partitionBy("ts_code"))
    series = F.array(*[F.struct(F.lit(kind).alias("adjustment_type"), *[value(F.col(p) * F.col("factor")).alias(p) for p in PRICES])
                       for kind, value in (("BWD", lambda v: v), ("FWD", lambda v: v / F.col("latest")))])
    return usable.withColumn("latest", latest).select("ts_code", "trade_date", F.inline(series))
