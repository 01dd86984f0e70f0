"""Daily bar ingest jobs and their read-only views.

Each function here takes ``(spark, root)`` where ``root`` is the folder of
raw tables, and returns a DataFrame. ``run_daily_ingest`` is the job that
writes: it decodes landed replies, quarantines error replies, writes the new
bar store to a new folder, upserts the fetch log and warns about thin days
after the write.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import bars as B
from barvault.session import fresh_folder
from barvault.sources.tables import Tables, read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = date(2026, 8, 23)
DEFAULT_CUTOFF = datetime(2026, 7, 31, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_ROLLBACK_DAY = "2026-07-15"
ALL_DATES = "all"
FILES_PER_MONTH = 16  # At most; splits a month of a very large store between tasks.


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of every successful landed reply, keyed by reply and item position."""
    return B.decode_payloads(read_table(spark, root, "bar_replies"))


def failed_replies(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined error replies: reply id, code and message."""
    return B.failed_replies(read_table(spark, root, "bar_replies"))


def ingested_store(spark: SparkSession, root: str, replies: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return B.ingest_bars(t.daily_bars, t.bar_replies if replies is None else replies)


def run_daily_ingest(spark: SparkSession, root: str, target: str, trade_date: str | None = None,
                     watchlist_root: str | None = None, min_rows: int = 100,
                     as_of: date = DEFAULT_AS_OF) -> dict[str, str]:
    """The whole daily ingest, writing every output below ``target``.

    ``trade_date`` limits the run to the replies requested for that date; without
    one, the calendar and probe rule picks the latest for ``as_of``, and ``ALL_DATES``
    applies every landed reply. ``watchlist_root`` (a folder holding ``watchlist_lines``)
    keeps only the listed codes, in the log and health counts too. Returns the written paths.
    """
    t = Tables(spark, root)
    replies = t.bar_replies
    if trade_date is None:
        picked = B.latest_trade_date(t.trade_calendar, t.daily_bars, as_of).collect()
        if not picked:
            raise RuntimeError(f"no trade date found in the 20 days before {as_of}")
        trade_date = picked[0]["trade_date"]
    if trade_date != ALL_DATES:
        replies = replies.filter(B.reply_trade_date(F.col("params")) == trade_date)
    feed, codes = B.decode_payloads(replies), None
    if watchlist_root is not None:
        codes = B.watchlist_codes(read_table(spark, watchlist_root, "watchlist_lines")).select("ts_code").distinct()
        feed = feed.join(codes, "ts_code", "left_semi")
    paths = {name: f"{target}/{name}" for name in ("daily_bars", "quarantine", "fetch_log", "health")}
    B.failed_replies(replies).write.mode("errorifexists").parquet(paths["quarantine"])
    store = B.apply_replies(t.daily_bars, feed, with_lineage=True)
    write_store(store, paths["daily_bars"])
    written = spark.read.parquet(paths["daily_bars"])
    fetched = B.fetched_codes(replies, codes)
    B.fetch_log_update(t.fetch_log, fetched).write.mode("errorifexists").parquet(paths["fetch_log"])
    health = B.batch_health(fetched, written, min_rows)
    health.write.mode("errorifexists").parquet(paths["health"])
    for row in spark.read.parquet(paths["health"]).filter("thin").collect():
        log.warning("trade date %s loaded only %d rows (store total %d)",
                    row["trade_date"], row["loaded"], row["store_total"])
    return paths


def store_month(trade_date: Column) -> Column:
    """Partition of a bar: the month of its normalised date (``invalid`` when it has none).

    Both raw forms of a date fall in the same month, so a key's month never
    changes and a merge only ever touches the months of the incoming bars.
    """
    # A letter prefix keeps partition discovery from reading the values back as integers.
    return F.coalesce(F.concat(F.lit("m"), F.date_format(B.parse_date(trade_date), "yyyyMM")), F.lit("invalid"))


def write_store(store: DataFrame, path: str) -> None:
    """Write a bar store (with its lineage columns) partitioned by trade month, each month in a few files by code."""
    (store.withColumn("trade_month", store_month(F.col("trade_date")))
     .repartition("trade_month", F.pmod(F.hash("ts_code"), F.lit(FILES_PER_MONTH)))
     .write.mode("errorifexists").partitionBy("trade_month").parquet(path))


def run_incremental_ingest(spark: SparkSession, store_path: str, replies: DataFrame, staging: str) -> str:
    """Apply new replies to a month-partitioned store, rewriting only the months they touch.

    The months of the incoming bars (at most one per calendar month) select the
    store partitions to read, so the scan is pruned to them; the merged months
    are staged first, because a path cannot be overwritten while it is read,
    and then replace their partitions with dynamic partition overwrite. Months
    the replies do not touch are neither read nor written.
    """
    feed = B.decode_payloads(replies)
    months = [r["trade_month"] for r in
              feed.select(store_month(F.col("trade_date")).alias("trade_month")).distinct().collect()]
    if not months:
        return store_path
    current = spark.read.parquet(store_path).filter(F.col("trade_month").isin(months)).drop("trade_month")
    write_store(B.apply_replies(current, feed, with_lineage=True), staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_month").parquet(store_path))
    return store_path


def daily_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole ingest into a fresh folder and return the written bar store."""
    paths = run_daily_ingest(spark, root, fresh_folder(spark, "daily-ingest"), ALL_DATES)
    return spark.read.parquet(paths["daily_bars"]).select(*B.BAR_COLUMNS)


def latest_trade_date(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The trade date an ingest for ``as_of`` should fetch, from the calendar or the probe code."""
    t = Tables(spark, root)
    return B.latest_trade_date(t.trade_calendar, t.daily_bars, as_of)


def filter_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the codes listed in each watchlist file."""
    t = Tables(spark, root)
    return B.filter_watchlist(t.daily_bars, t.watchlist_lines)


def derive_changes(spark: SparkSession, root: str) -> DataFrame:
    """Previous stored close, change and percent change of every bar with a valid date."""
    return B.derive_changes(read_table(spark, root, "daily_bars"))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bar count and volume/turnover sums per raw trade date of the bar store."""
    return B.daily_totals(read_table(spark, root, "daily_bars"))


def approx_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and an approximate distinct-code count per raw trade date."""
    return B.approx_daily_profile(read_table(spark, root, "daily_bars"))


def fetch_log_update(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log upserted from successful replies (new time and count, old note kept)."""
    t = Tables(spark, root)
    return B.fetch_log_update(t.fetch_log, B.fetched_codes(t.bar_replies))


def batch_health(spark: SparkSession, root: str, min_rows: int = 100) -> DataFrame:
    """Codes loaded per fetched trade date, the store total and a thin-day flag."""
    t = Tables(spark, root)
    return B.batch_health(B.fetched_codes(t.bar_replies), ingested_store(spark, root), min_rows)


def bar_store_as_of(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The ingested bar store as it stood at ``cutoff`` (only replies received by then)."""
    replies = B.replies_until(read_table(spark, root, "bar_replies"), cutoff)
    return ingested_store(spark, root, replies)


def rollback_replies(spark: SparkSession, root: str, day: str = DEFAULT_ROLLBACK_DAY) -> DataFrame:
    """The ingested store as if the replies received on ``day`` (UTC) had never landed."""
    replies = read_table(spark, root, "bar_replies")
    removed = B.replies_received_on(replies, day)
    return ingested_store(spark, root, B.replies_excluding(replies, removed))


def bar_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For each key of the ingested store: the reply and item that last wrote it, or the legacy store."""
    t = Tables(spark, root)
    return B.bar_lineage(t.daily_bars, t.bar_replies)


def ohlc_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Price sanity audit of the ingested bar store."""
    return B.ohlc_sanity(ingested_store(spark, root))
