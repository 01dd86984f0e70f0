"""How prices moved against the market after corporate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.operators.events import bars_with_prev_close, event_days, on_first_bar


def abnormal_moves(canonical: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Each bar with ``moves``: per horizon h, the summed abnormal returns from the bar to the h-th after it.

    A return is missing where a close is missing or the previous one is 0. Sums are
    differences of running totals, so long horizons cost no more; a running count of
    missing returns tells which ones are broken, and those are left out.
    """
    bars = bars_with_prev_close(canonical).withColumn("rate", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))
    market = bars.groupBy(F.col("trade_date").alias("of_date")).agg(F.avg("rate").alias("market"))
    bars = bars.join(market, F.col("trade_date") == F.col("of_date")).withColumn("abnormal", F.col("rate") - F.col("market"))
    by_date = Window.partitionBy("ts_code").orderBy("trade_date")
    bars = bars.withColumns({"total": F.sum(F.coalesce("abnormal", F.lit(0.0))).over(by_date), "missing": F.count_if(F.col("abnormal").isNull()).over(by_date)})
    own = F.coalesce("abnormal", F.lit(0.0))
    bars = bars.withColumns({"__before": F.col("total") - own, "__missing_before": F.col("missing") - F.col("abnormal").isNull().cast("int")})
    bars = bars.withColumns({f"__{h}": F.when(F.lead("missing", h).over(by_date) == F.col("__missing_before"), F.lead("total", h).over(by_date) - F.col("__before"))
                             for h in horizons})
    moves = F.filter(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"__{h}").alias("move")) for h in horizons]), lambda m: m["move"].isNotNull())
    return bars.select("ts_code", "trade_date", "prev_bar_date", moves.alias("moves"))


def event_study(reports: DataFrame, canonical: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Per event type and horizon: how many event subjects have a whole run of returns, their mean abnormal move and its spread."""
    moves = on_first_bar(event_days(reports, "event_type"), abnormal_moves(canonical, horizons), ["moves"])
    return (moves.select("event_type", F.inline("moves")).groupBy("event_type", "horizon")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("move").alias("mean_abnormal"), F.stddev_samp("move").alias("sd_abnormal")))
