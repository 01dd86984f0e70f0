"""Technical indicators per code and day over one adjusted price series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.operators.smoothing import faded_sums

INDICATORS = ["ma20", "volatility20", "rsi14", "macd", "macd_signal", "atr14"]


def _averaged(value: Column, first: int, n: int, by_date: Window) -> tuple[Column, float]:
    """Inputs of a smoothed mean: the plain mean of the first ``n`` values (from place ``first`` on), then each value's n-th part."""
    seed = first + n - 1
    mean = F.avg(value).over(by_date.rowsBetween(1 - n, 0))
    return F.when(F.col("place") == seed, mean).when(F.col("place") > seed, value / n), (n - 1) / n


def _exponential(value: Column, n: int) -> tuple[Column, float]:
    """Inputs of an exponential mean that starts at the first value."""
    weight = 2 / (n + 1)
    return F.when(F.col("place") == 0, value).otherwise(value * weight), 1 - weight


def technical_indicators(prices: DataFrame) -> DataFrame:
    """Moving average, volatility, RSI, MACD with its signal, and average true range.

    ``prices`` has one row per code and date with high, low and close; rows with a price
    that is missing or not above 0 are left out, and missing days aren't filled. An
    indicator is NULL until enough values exist.
    """
    by_date = Window.partitionBy("ts_code").orderBy("trade_date")
    rows = (prices.filter("high > 0 and low > 0 and close > 0").select("ts_code", "trade_date", "high", "low", "close")
            .withColumns({"place": F.row_number().over(by_date) - 1, "previous": F.lag("close").over(by_date)}))
    change = F.col("close") - F.col("previous")
    rows = rows.withColumns({
        "change_rate": F.col("close") / F.col("previous") - 1, "gain": F.greatest(change, F.lit(0.0)), "loss": F.greatest(-change, F.lit(0.0)),
        "reach": F.when(F.col("previous").isNotNull(), F.greatest(
            F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("previous")), F.abs(F.col("low") - F.col("previous"))))})
    # greatest() skips NULL, so the first bar would count as a change of 0.
    rows = rows.withColumns({c: F.when(F.col("previous").isNotNull(), F.col(c)) for c in ("gain", "loss")})
    last_20 = by_date.rowsBetween(-19, 0)
    rows = rows.withColumns({
        "ma20": F.when(F.col("place") >= 19, F.avg("close").over(last_20)),
        "volatility20": F.when(F.col("place") >= 20, F.stddev_samp("change_rate").over(last_20)),
        **{f"{c}_input": _averaged(F.col(c), 1, 14, by_date)[0] for c in ("gain", "loss", "reach")}})
    smoothed = faded_sums(rows, "ts_code", "place", {
        **{f"mean_{c}": (F.col(f"{c}_input"), 13 / 14) for c in ("gain", "loss", "reach")},
        "ema12": _exponential(F.col("close"), 12), "ema26": _exponential(F.col("close"), 26)})
    smoothed = smoothed.withColumn("macd", F.col("ema12") - F.col("ema26"))
    smoothed = faded_sums(smoothed, "ts_code", "place", {"macd_signal": _exponential(F.col("macd"), 9)})
    moved = F.col("mean_gain") + F.col("mean_loss")
    return smoothed.select("ts_code", "trade_date", "close", "ma20", "volatility20",
                           F.when((F.col("place") >= 14) & (moved > 0), 100 * F.col("mean_gain") / moved).alias("rsi14"),
                           "macd", "macd_signal", F.when(F.col("place") >= 14, F.col("mean_reach")).alias("atr14"))
