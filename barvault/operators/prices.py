"""Canonical prices: source priority, controlled upsert, archive tiers and dual-write comparison."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.dates import parse_date
from barvault.operators.bars import BAR_KEY, BAR_MEASURES, canonical_bars, decode_payloads, latest_feed_bars

PRICE_MEASURES = ["open", "high", "low", "close", "vol", "amount"]


def _compact(raw: Column) -> Column:
    return ~raw.contains("-")


def select_best_source(replies: DataFrame, bars: DataFrame) -> DataFrame:
    """One bar per code and normalised date: the provider feed before the legacy store."""
    feed = latest_feed_bars(replies).select(
        "ts_code", parse_date(F.col("trade_date")).alias("d"), F.lit(1).alias("priority"),
        _compact(F.col("trade_date")).alias("compact"), F.lit("FEED").alias("source"), *PRICE_MEASURES)
    legacy = bars.select(
        "ts_code", parse_date(F.col("trade_date")).alias("d"), F.lit(2).alias("priority"),
        _compact(F.col("trade_date")).alias("compact"), F.lit("LEGACY").alias("source"), *PRICE_MEASURES)
    both = feed.unionByName(legacy).filter(F.col("d").isNotNull())
    best = both.groupBy("ts_code", "d").agg(F.min(F.struct(
        "priority", (~F.col("compact")).alias("dashed"), "source", *PRICE_MEASURES)).alias("v"))
    return best.select("ts_code", F.col("d").alias("trade_date"), "v.source",
                       *[F.col(f"v.{m}").alias(m) for m in PRICE_MEASURES])


PRICE_KEY = ["ts_code", "trade_date", "adjustment_type", "source"]


def legacy_prices(bars: DataFrame) -> DataFrame:
    """The legacy store as canonical prices (source LEGACY, no load times)."""
    c = canonical_bars(bars)
    return c.select("ts_code", "trade_date", F.lit("RAW").alias("adjustment_type"), F.lit("LEGACY").alias("source"),
                    *PRICE_MEASURES, F.lit(None).cast("timestamp").alias("first_loaded_at"),
                    F.lit(None).cast("timestamp").alias("loaded_at"))


def feed_batch(replies: DataFrame) -> DataFrame:
    """Decoded feed bars as a price batch with their apply order (received_at, reply_id, item)."""
    return (decode_payloads(replies)
            .select("ts_code", parse_date(F.col("trade_date")).alias("trade_date"), F.lit("RAW").alias("adjustment_type"),
                    F.lit("FEED").alias("source"), *PRICE_MEASURES, "received_at", "reply_id", "item_pos")
            .filter(F.col("trade_date").isNotNull()))


def upsert_prices(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Keyed upsert on (code, date, adjustment, source); the bar received last gives measures
    and ``loaded_at``, be it stored or new, while ``first_loaded_at`` keeps the first load. Sources never mix."""
    cur = current.select(*PRICE_KEY, F.struct(
        F.col("loaded_at").alias("t"), F.lit(0).alias("p"), F.lit(None).cast("long").alias("r"),
        F.lit(None).cast("int").alias("i"), *PRICE_MEASURES, F.col("loaded_at").alias("loaded_at")).alias("v"),
        F.col("first_loaded_at").alias("f"))
    new = batch.select(*PRICE_KEY, F.struct(
        F.col("received_at").alias("t"), F.lit(1).alias("p"), F.col("reply_id").alias("r"),
        F.col("item_pos").alias("i"), *PRICE_MEASURES, F.col("received_at").alias("loaded_at")).alias("v"),
        F.col("received_at").alias("f"))
    merged = cur.unionByName(new).groupBy(*PRICE_KEY).agg(F.max("v").alias("v"), F.min("f").alias("first_loaded_at"))
    return merged.select(*PRICE_KEY, *[F.col(f"v.{m}").alias(m) for m in PRICE_MEASURES],
                         "first_loaded_at", F.col("v.loaded_at").alias("loaded_at"))


def split_tiers(store: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """(archive, hot): valid dates before ``cutoff`` go to the archive, the rest stays hot."""
    d = parse_date(F.col("trade_date"))
    with_d = store.withColumn("_d", d)
    archive = with_d.filter(F.col("_d") < F.lit(cutoff)).withColumn("month", F.date_format("_d", "yyyy-MM")).drop("_d")
    hot = with_d.filter(F.col("_d").isNull() | (F.col("_d") >= F.lit(cutoff))).drop("_d")
    return archive, hot


def tier_report(archive: DataFrame, hot: DataFrame) -> DataFrame:
    def rep(df: DataFrame, tier: str) -> DataFrame:
        d = parse_date(F.col("trade_date"))
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.min(d).alias("min_date"),
                      F.max(d).alias("max_date")).select(F.lit(tier).alias("tier"), "rows", "min_date", "max_date")
    return rep(archive, "archive").unionByName(rep(hot, "hot"))


def dual_write_compare(bars: DataFrame, replies: DataFrame) -> DataFrame:
    """Per raw trade date held by both the legacy store (compact dates) and the feed."""
    feed = latest_feed_bars(replies).select(*BAR_KEY, F.struct(*BAR_MEASURES).alias("f"), F.lit(True).alias("in_f"))
    # Only dates that the feed holds can be compared, so the rest of the store's history stays out of the join.
    legacy = (bars.filter(_compact(F.col("trade_date"))).join(feed.select("trade_date").distinct(), "trade_date", "left_semi").dropDuplicates(BAR_KEY)
              .select(*BAR_KEY, F.struct(*BAR_MEASURES).alias("l"), F.lit(True).alias("in_l")))
    j = legacy.join(feed, BAR_KEY, "full")
    same = F.lit(True)
    for m in BAR_MEASURES:
        same = same & F.col(f"l.{m}").eqNullSafe(F.col(f"f.{m}"))
    per = j.groupBy("trade_date").agg(
        F.count_if(F.col("in_l").isNotNull()).cast("long").alias("legacy_rows"),
        F.count_if(F.col("in_f").isNotNull()).cast("long").alias("feed_rows"),
        F.count_if(F.col("in_l").isNotNull() & F.col("in_f").isNull()).cast("long").alias("missing_in_feed"),
        F.count_if(F.col("in_l").isNull() & F.col("in_f").isNotNull()).cast("long").alias("extra_in_feed"),
        F.count_if(F.col("in_l").isNotNull() & F.col("in_f").isNotNull() & ~same).cast("long").alias("changed"))
    return (per.filter((F.col("legacy_rows") > 0) & (F.col("feed_rows") > 0))
            .withColumn("passed", (F.col("missing_in_feed") == 0) & (F.col("extra_in_feed") == 0)
                        & (F.col("changed") == 0)))
