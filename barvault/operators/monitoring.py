"""Feed monitoring: data gaps, ingest status, raw artifacts and the dual-write gate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.functions.codes import last_segment, suffix_exchange
from barvault.functions.dates import parse_date
from barvault.operators.bars import reply_trade_date


def detect_gaps(bars: DataFrame, mapping: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every missing bar of a mapped code on an open day of its exchange, as an OPEN gap.

    The calendar has one row per exchange and day, so it is a small, fixed-size
    table and is broadcast: each code expands to its exchange's open days inside
    its own task, with no shuffle on the three-valued exchange key. The anti-join
    against actual bars then shuffles on (code, day), which spreads evenly.
    """
    d = parse_date(F.col("trade_date"))
    span = bars.select(d.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    open_days = (calendar.filter(F.col("is_open") == 1)
                 .select("exchange", parse_date(F.col("cal_date")).alias("gap_date")).distinct()
                 .filter((F.col("gap_date") >= lo) & (F.col("gap_date") <= hi)))
    codes = mapping.select("ts_code", "list_date",
                           suffix_exchange(last_segment(F.col("ts_code"))).alias("exchange"))
    expected = (codes.join(F.broadcast(open_days), "exchange", "inner")
                .filter(F.col("list_date").isNull() | (F.col("gap_date") >= F.col("list_date")))
                .select("ts_code", "gap_date"))
    present = bars.select("ts_code", d.alias("gap_date")).filter(F.col("gap_date").isNotNull()).distinct()
    return (expected.join(present, ["ts_code", "gap_date"], "left_anti")
            .withColumn("status", F.lit("OPEN")))


def ingest_status(replies: DataFrame, gaps: DataFrame, as_of: datetime) -> DataFrame:
    """Per API: successes, failures, latest success, whole hours stale, dates loaded, open gaps."""
    cutoff = F.lit(as_of).cast("timestamp")
    seen = replies.filter(F.col("received_at") <= cutoff).dropDuplicates(["reply_id"])
    ok = F.coalesce(F.col("code") == 0, F.lit(False))
    n_gaps = gaps.select(F.count(F.lit(1))).scalar()
    per = seen.groupBy("api_name").agg(
        F.count_if(ok).cast("long").alias("successes"),
        F.count_if(~ok).cast("long").alias("failures"),
        F.max(F.when(ok, F.col("received_at"))).alias("latest_success_at"),
        F.count_distinct(F.when(ok, reply_trade_date(F.col("params")))).cast("long").alias("dates_loaded"))
    stale = F.floor((F.unix_micros(cutoff) - F.unix_micros(F.col("latest_success_at"))) / F.lit(3_600_000_000))
    return per.select("api_name", "successes", "failures", "latest_success_at", stale.cast("long").alias("hours_stale"),
                      "dates_loaded", n_gaps.cast("long").alias("open_gaps"))


def reply_content_hash(replies: DataFrame) -> DataFrame:
    return replies.withColumn("content_hash", F.sha2(F.to_json(F.struct("params", "code", "msg", "data")), 256))


def register_artifacts(replies: DataFrame) -> DataFrame:
    """Each landed reply file as a raw artifact; equal content repeated within one run is rejected."""
    files = reply_content_hash(replies.dropDuplicates(["reply_id"])).withColumn(
        "run_date", reply_trade_date(F.col("params")))
    kept = (files.filter(F.col("run_date").isNotNull()).groupBy("run_date", "content_hash")
            .agg(F.min("reply_id").alias("kept_id")))
    return (files.join(kept, ["run_date", "content_hash"], "left")
            .select("reply_id", "run_date", "content_hash", "received_at",
                    F.coalesce(F.col("reply_id") != F.col("kept_id"), F.lit(False)).alias("rejected")))


def dual_write_gate(compare: DataFrame, gaps: DataFrame, sign_offs: bool = True,
                    min_trading_days: int = 20, min_calendar_days: int = 30) -> DataFrame:
    """Whether the legacy feed can retire: enough passing compared days and no open gaps."""
    d = parse_date(F.col("trade_date"))
    span = compare.agg(F.count(F.lit(1)).cast("long").alias("trading_days"),
                       F.min(d).alias("first"), F.max(d).alias("last"),
                       F.count_if(~F.col("passed")).cast("long").alias("failing_days"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    open_gaps = gaps.filter((F.col("gap_date") >= first) & (F.col("gap_date") <= last)).select(
        F.count(F.lit(1))).scalar()
    cal_days = (F.datediff(F.col("last"), F.col("first")) + 1).cast("int")
    return span.select(
        "trading_days", cal_days.alias("calendar_days"), "failing_days", open_gaps.cast("long").alias("open_gaps"),
        (F.coalesce((F.col("trading_days") >= min_trading_days) & (cal_days >= min_calendar_days), F.lit(False))
         & (F.col("failing_days") == 0) & (open_gaps == 0) & F.lit(sign_offs)).alias("ready"))


def resolve_gaps(gaps: DataFrame, feed: DataFrame) -> DataFrame:
    """All recorded gaps, the open ones closed by the first delivery after they were recorded.

    ``feed`` are decoded bars. A gap without a code stands for its whole date and closes
    with any bar of it. Adds ``resolved_at`` and ``reply_id`` of that delivery; a gap
    recorded twice closes twice, and gaps that aren't open stay as they are.
    """
    delivered = (feed.select(F.col("ts_code").alias("of_code"), parse_date(F.col("trade_date")).alias("of_date"), "received_at", "reply_id")
                 .filter(F.col("of_date").isNotNull()))
    waiting = gaps.filter(F.col("status") == "OPEN").select("gap_id", "ts_code", "gap_date", "created_at")
    later = F.col("received_at") > F.col("created_at")
    per_code = waiting.join(delivered, (F.col("ts_code") == F.col("of_code")) & (F.col("gap_date") == F.col("of_date")) & later)
    # Whole dates are met by replies, of which a date has few, not by their bars.
    replies = delivered.select("of_date", "received_at", "reply_id").distinct()
    per_date = waiting.filter(F.col("ts_code").isNull()).join(replies, (F.col("gap_date") == F.col("of_date")) & later)
    columns = ["gap_id", "received_at", "reply_id"]
    first = (per_code.select(*columns).unionByName(per_date.select(*columns)).groupBy("gap_id")
             .agg(F.min(F.struct("received_at", "reply_id")).alias("by")))
    return (gaps.join(first, "gap_id", "left").withColumns({
        "status": F.when(F.col("by").isNotNull(), "RESOLVED").otherwise(F.col("status")),
        "resolved_at": F.col("by.received_at"), "reply_id": F.col("by.reply_id")}).drop("by"))
