"""Whole-table cleaning reports: raw dates, raw instants and exchange codes.

Each report covers every distinct raw value found in the raw tables, so a
data team sees every reject with its reason before anything is migrated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.codes import code_suffix, code_symbol, suffix_mic
from barvault.functions.dates import with_date
from barvault.functions.instants import with_instant
from barvault.sources.tables import Tables

LEGACY_ZONE = "Asia/Shanghai"


def date_report(raw_values: DataFrame) -> DataFrame:
    """raw -> date, is_canonical, error for a one-column frame of raw texts."""
    staged = with_date(raw_values, "raw", "date", "error")
    return staged.select("raw", "date", F.coalesce(F.col("raw") == F.date_format("date", "yyyy-MM-dd"), F.lit(False))
                         .alias("is_canonical"), "error")


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text of the raw tables, normalised, with a reject reason."""
    t = Tables(spark, root)
    raws = (t.daily_bars.select(F.col("trade_date").alias("raw"))
            .unionByName(t.stock_listings.select(F.col("list_date").alias("raw")))
            .unionByName(t.fetch_log.select(F.col("trade_date").alias("raw")))
            .unionByName(t.broker_positions.select(F.col("as_of_date").alias("raw")))
            .filter(F.col("raw").isNotNull()).distinct())
    return date_report(raws)


def instant_report(pairs: DataFrame) -> DataFrame:
    """(raw, zone) -> utc, error."""
    return with_instant(pairs, "raw", F.col("zone"), "utc", "error").select("raw", "zone", "utc", "error")


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw report and fetch time with its zone, as a UTC instant or a reject reason."""
    t = Tables(spark, root)
    events = (t.event_reports.filter(F.col("event_time").isNotNull())
              .select(F.col("event_time").alias("raw"), F.col("event_timezone").alias("zone")))
    # Every distinct fetch time, NULL included: a missing fetch time is reported as an error.
    fetches = t.fetch_log.select(F.col("fetched_at").alias("raw"), F.lit(LEGACY_ZONE).alias("zone"))
    return instant_report(events.unionByName(fetches).distinct())


def parse_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, suffix and market identifier of every distinct exchange code."""
    t = Tables(spark, root)
    codes = (t.daily_bars.select("ts_code").unionByName(t.stock_listings.select("ts_code"))
             .filter(F.col("ts_code").isNotNull()).distinct())
    suffix = code_suffix(F.col("ts_code"))
    mic = suffix_mic(suffix)
    return codes.select("ts_code", code_symbol(F.col("ts_code")).alias("symbol"), suffix.alias("suffix"),
                        mic.alias("mic"), mic.isNotNull().alias("accepted"))
