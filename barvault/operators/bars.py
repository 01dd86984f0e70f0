"""Daily bar ingest: decode landed provider replies and apply them to the bar store.

A provider reply is ``{code, msg, data: {fields, items}}`` where ``fields``
names the columns of every item and its order varies from reply to reply.
Replies are applied in (received_at, reply_id, item order); for each key
``(ts_code, trade_date)`` the last bar wins and replaces all nine measures,
even with NULL. Keys are raw text, so ``20260624`` and ``2026-06-24`` differ.

The merge is one shuffle on the bar key: legacy rows and decoded bars are
unioned with an ordering struct and reduced with ``max``, which Spark
pre-aggregates on the map side, so no window has to sort whole partitions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.functions.dates import parse_date, strip_space
from barvault.functions.instants import local_text
from barvault.sources.tables import BAR_MEASURES

BAR_KEY = ["ts_code", "trade_date"]
BAR_COLUMNS = BAR_KEY + BAR_MEASURES
LINEAGE_COLUMNS = ["origin", "reply_id", "item_pos", "received_at"]

# Decimal text as the provider sends it; anything else becomes NULL.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def reply_succeeded(code: Column, data: Column) -> Column:
    return F.coalesce((code == 0) & data.isNotNull(), F.lit(False))


def reply_trade_date(params: Column) -> Column:
    """The trade date a reply was requested for, from its request JSON."""
    return F.get_json_object(params, "$.trade_date")


def _decimal(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def successful_replies(replies: DataFrame) -> DataFrame:
    """Successful replies, one per reply_id (a file landed twice is one reply)."""
    return (replies.filter(reply_succeeded(F.col("code"), F.col("data")))
            .dropDuplicates(["reply_id"]))


def failed_replies(replies: DataFrame) -> DataFrame:
    """Error replies to quarantine: non-zero or NULL code, or no data."""
    return (replies.filter(~reply_succeeded(F.col("code"), F.col("data")))
            .select("reply_id", "code", "msg")
            .dropDuplicates(["reply_id"]))


def decode_items(replies: DataFrame, measures: list[str]) -> DataFrame:
    """Every item of each successful reply, values matched by field name and ``measures`` as numbers.

    A measure that the reply lacks, or that isn't decimal text, is NULL.
    """
    items = (successful_replies(replies)
             .select("reply_id", "received_at", F.col("data.fields").alias("fields"),
                     F.posexplode("data.items").alias("pos", "item")))

    def field(name: str) -> Column:
        idx = F.array_position(F.col("fields"), F.lit(name))
        return F.when(idx > 0, F.try_element_at(F.col("item"), idx.cast("int")))

    return items.select(
        "reply_id",
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        "received_at",
        field("ts_code").alias("ts_code"),
        field("trade_date").alias("trade_date"),
        *[_decimal(field(m)).alias(m) for m in measures],
    )


def has_key(items: DataFrame) -> DataFrame:
    """Items that name a code and a trade date."""
    return items.filter(F.col("ts_code").isNotNull() & (F.col("ts_code") != "")
                        & F.col("trade_date").isNotNull() & (F.col("trade_date") != ""))


def decode_payloads(replies: DataFrame) -> DataFrame:
    """One typed bar per item of each successful reply that names a code and a trade date."""
    return has_key(decode_items(replies, BAR_MEASURES))


def _versioned(df: DataFrame, priority: int, lineage: bool) -> DataFrame:
    if lineage:
        order = [F.lit(priority).alias("priority"), F.col("received_at"), F.col("reply_id"), F.col("item_pos")]
    else:
        order = [F.lit(priority).alias("priority"), F.lit(None).cast("timestamp").alias("received_at"),
                 F.lit(None).cast("long").alias("reply_id"), F.lit(None).cast("int").alias("item_pos")]
    return df.select(*BAR_KEY, F.struct(*order, *[F.col(m) for m in BAR_MEASURES]).alias("v"))


def apply_replies(store: DataFrame, feed: DataFrame, with_lineage: bool = True) -> DataFrame:
    """Apply decoded reply bars to a bar store; the last bar per key wins.

    ``store`` may already carry lineage columns (a store written by an earlier
    run); those rows then keep their reply order so that a late file with an
    older ``received_at`` cannot overwrite a newer bar.
    """
    if "origin" in store.columns:
        stored = store.select(*BAR_KEY, F.struct(
            F.when(F.col("origin") == "FEED", F.lit(1)).otherwise(F.lit(0)).alias("priority"),
            "received_at", "reply_id", "item_pos", *BAR_MEASURES).alias("v"))
    else:
        stored = _versioned(store, 0, lineage=False)
    merged = (stored.unionByName(_versioned(feed, 1, lineage=True))
              .groupBy(*BAR_KEY).agg(F.max("v").alias("v")))
    out = merged.select(*BAR_KEY, *[F.col(f"v.{m}").alias(m) for m in BAR_MEASURES],
                        F.when(F.col("v.priority") == 1, F.lit("FEED")).otherwise(F.lit("LEGACY")).alias("origin"),
                        F.col("v.reply_id").alias("reply_id"), F.col("v.item_pos").alias("item_pos"),
                        F.col("v.received_at").alias("received_at"))
    return out if with_lineage else out.select(*BAR_COLUMNS)


def ingest_bars(store: DataFrame, replies: DataFrame) -> DataFrame:
    """The bar store after applying every successful reply (plain bar columns)."""
    return apply_replies(store, decode_payloads(replies), with_lineage=False)


def latest_feed_bars(replies: DataFrame) -> DataFrame:
    """Decoded feed bars with the last one winning per key, without a legacy start."""
    return (_versioned(decode_payloads(replies), 1, lineage=True)
            .groupBy(*BAR_KEY).agg(F.max("v").alias("v"))
            .select(*BAR_KEY, *[F.col(f"v.{m}").alias(m) for m in BAR_MEASURES]))


def bar_lineage(store: DataFrame, replies: DataFrame) -> DataFrame:
    """Per key of the ingested store: the reply and item that last wrote it, or LEGACY."""
    return apply_replies(store, decode_payloads(replies), with_lineage=True).select(
        *BAR_KEY, *LINEAGE_COLUMNS)


def replies_until(replies: DataFrame, cutoff) -> DataFrame:
    """Only the replies received at or before ``cutoff`` (the store as it stood then)."""
    return replies.filter(F.col("received_at") <= F.lit(cutoff).cast("timestamp"))


def replies_excluding(replies: DataFrame, removed: DataFrame) -> DataFrame:
    """Replies minus the chosen ones (``removed`` holds a ``reply_id`` column)."""
    return replies.join(removed.select("reply_id").distinct(), "reply_id", "left_anti")


def replies_received_on(replies: DataFrame, day: str) -> DataFrame:
    """Reply ids received on one UTC calendar day."""
    return (replies.filter(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at")))
                           == F.lit(day).cast("date"))
            .select("reply_id").distinct())


def fetched_codes(replies: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """What successful replies brought: each requested trade date with its codes and when they last came.

    A date whose replies brought no code has one row with a NULL code. ``only`` (a
    ``ts_code`` column) keeps the codes of a watchlist; dates stay even if none is left.
    """
    at = F.array_position("data.fields", F.lit("ts_code"))
    code = F.when(at > 0, F.try_element_at("item", at.cast("int")))
    rows = (successful_replies(replies).select("*", F.explode_outer("data.items").alias("item"))
            .select(reply_trade_date(F.col("params")).alias("trade_date"), F.when(code != "", code).alias("ts_code"), "received_at")
            .filter(F.col("trade_date").isNotNull()))
    if only is not None:
        listed = only.select("ts_code").distinct().withColumn("listed", F.lit(True))
        rows = rows.join(listed, "ts_code", "left").withColumn("ts_code", F.when(F.col("listed"), F.col("ts_code"))).drop("listed")
    return rows.groupBy("trade_date", "ts_code").agg(F.max("received_at").alias("received_at"))


def fetched_dates(fetched: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Per trade date of ``fetched_codes``: the last fetch time and the distinct codes."""
    return fetched.groupBy("trade_date").agg(
        local_text(F.max("received_at"), zone).alias("fetched_at"), F.count_distinct("ts_code").alias("loaded"))


def fetch_log_update(log: DataFrame, fetched: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Upsert the fetch log: a fetched date gets the new time and count and keeps its note."""
    new = fetched_dates(fetched, zone).select("trade_date", F.col("fetched_at").alias("new_at"),
                                              F.col("loaded").alias("new_rows"), F.lit(True).alias("fetched"))
    old = log.select("trade_date", "fetched_at", "rows", "note", F.lit(True).alias("logged"))
    joined = old.join(new, "trade_date", "full")
    fetched = F.coalesce(F.col("fetched"), F.lit(False))
    return joined.select(
        "trade_date",
        F.when(fetched, F.col("new_at")).otherwise(F.col("fetched_at")).alias("fetched_at"),
        F.when(fetched, F.col("new_rows")).otherwise(F.col("rows")).alias("rows"),
        F.when(F.col("logged").isNull(), F.lit("")).otherwise(F.col("note")).alias("note"),
    )


def batch_health(fetched: DataFrame, store_after: DataFrame, min_rows: int = 100) -> DataFrame:
    """Rows loaded per fetched trade date, the store total, and a thin-day flag."""
    total = store_after.select(F.count(F.lit(1))).scalar()
    return (fetched_dates(fetched)
            .select("trade_date", "loaded", total.alias("store_total"),
                    (F.col("loaded") < F.lit(min_rows)).alias("thin")))


def latest_trade_date(calendar: DataFrame, bars: DataFrame, as_of: date,
                      exchange: str = "SSE", probe_code: str = "000001.SZ",
                      window_days: int = 20) -> DataFrame:
    """The trade date to fetch for ``as_of``: the calendar first, then a probe symbol.

    The calendar walk covers the ``window_days`` days ending at ``as_of``. If
    none is open, the probe search covers the next ``window_days`` days further
    back; if the calendar has no rows for the exchange at all, the probe covers
    the window ending at ``as_of`` instead. No row means nothing was found.
    """
    def days(end: date) -> list[str]:
        return [(end - timedelta(days=i)).strftime("%Y%m%d") for i in range(window_days)]

    near, far = days(as_of), days(as_of - timedelta(days=window_days))
    cal = calendar.filter(F.col("exchange") == exchange)
    cal_rows = cal.select(
        F.lit(1).alias("has_cal"),
        F.when(F.col("cal_date").isin(near) & (F.col("is_open") == 1), F.col("cal_date")).alias("cal_day"),
        F.lit(None).cast("string").alias("probe_near"), F.lit(None).cast("string").alias("probe_far"))
    probe = bars.filter((F.col("ts_code") == probe_code) & F.col("trade_date").isin(near + far))
    probe_rows = probe.select(
        F.lit(0).alias("has_cal"), F.lit(None).cast("string").alias("cal_day"),
        F.when(F.col("trade_date").isin(near), F.col("trade_date")).alias("probe_near"),
        F.when(F.col("trade_date").isin(far), F.col("trade_date")).alias("probe_far"))
    agg = cal_rows.unionByName(probe_rows).agg(
        F.max("has_cal").alias("has_cal"), F.max("cal_day").alias("cal_day"),
        F.max("probe_near").alias("probe_near"), F.max("probe_far").alias("probe_far"))
    has_cal = F.coalesce(F.col("has_cal"), F.lit(0)) == 1
    picked = (F.when(F.col("cal_day").isNotNull(), F.struct(F.col("cal_day").alias("d"), F.lit("calendar").alias("m")))
              .when(has_cal & F.col("probe_far").isNotNull(),
                    F.struct(F.col("probe_far").alias("d"), F.lit("probe").alias("m")))
              .when(~has_cal & F.col("probe_near").isNotNull(),
                    F.struct(F.col("probe_near").alias("d"), F.lit("probe").alias("m"))))
    return (agg.select(picked.alias("p")).filter(F.col("p").isNotNull())
            .select(F.col("p.d").alias("trade_date"), F.col("p.m").alias("method")))


def watchlist_codes(lines: DataFrame) -> DataFrame:
    """Codes of each watchlist file, read like the ingest reads them.

    A line is skipped when blank after stripping or when its first character,
    before stripping, is ``#``; other lines are stripped and kept as codes.
    """
    code = strip_space(F.col("line"))
    return (lines.filter(~F.col("line").startswith("#") & (code != ""))
            .select("watchlist_name", "line_no", code.alias("ts_code")))


def filter_watchlist(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """Bars of the codes listed in each watchlist (a code listed twice counts once)."""
    codes = watchlist_codes(lines).select("watchlist_name", "ts_code").distinct()
    return codes.join(bars, "ts_code", "inner").select("watchlist_name", *BAR_COLUMNS)


def derive_changes(bars: DataFrame) -> DataFrame:
    """Previous stored close, change and percent change per code, in date order."""
    valid = bars.withColumn("d", parse_date(F.col("trade_date"))).filter(F.col("d").isNotNull())
    w = Window.partitionBy("ts_code").orderBy("d", "trade_date")
    prev = F.lag("close").over(w)
    out = valid.select("ts_code", "trade_date", "close", prev.alias("prev_close"))
    change = F.when(F.col("prev_close") != 0, F.col("close") - F.col("prev_close"))
    return out.select("ts_code", "trade_date", "close", "prev_close", change.alias("change"),
                      F.when(F.col("prev_close") != 0,
                             (F.col("close") - F.col("prev_close")) / F.col("prev_close") * 100).alias("pct_chg"))


def daily_totals(bars: DataFrame) -> DataFrame:
    """Per raw trade date: bar count and sums of volume and turnover (all-NULL sums to NULL)."""
    return bars.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("bar_count"), F.sum("vol").alias("sum_vol"), F.sum("amount").alias("sum_amount"))


def approx_daily_profile(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct codes per raw trade date."""
    return bars.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.approx_count_distinct("ts_code", rsd).cast("long").alias("approx_codes"))


# Price sanity rules of a daily bar, in the order they are reported.
OHLC_RULES = [
    ("low_above_high", "low > high"),
    ("open_outside_range", "open < low OR open > high"),
    ("close_outside_range", "close < low OR close > high"),
    ("non_positive_price", "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0"),
    ("negative_volume", "vol < 0"),
    ("negative_turnover", "amount < 0"),
]


def ohlc_sanity(bars: DataFrame) -> DataFrame:
    """Bars whose prices or volumes break a sanity rule: one row per bar and broken rule.

    A rule over a NULL value does not fire; missing values are the job of the
    migration's value gate.
    """
    broken = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in OHLC_RULES]))
    return (bars.select(*BAR_KEY, "open", "high", "low", "close", "vol", "amount", F.explode(broken).alias("rule")))


def canonical_bars(bars: DataFrame) -> DataFrame:
    """Bars keyed by code and normalised date; compact raw text wins a shared date.

    Rows with an invalid date are dropped. The pick is a ``max`` over an
    ordering struct, so it pre-aggregates before the shuffle.
    """
    d = parse_date(F.col("trade_date"))
    return (bars.withColumn("d", d).filter(F.col("d").isNotNull())
            .groupBy("ts_code", "d")
            .agg(F.max(F.struct(
                (~F.col("trade_date").contains("-")).alias("compact"),
                F.col("trade_date").alias("raw"),
                *[F.col(m) for m in BAR_MEASURES])).alias("v"))
            .select("ts_code", F.col("d").alias("trade_date"), F.col("v.raw").alias("trade_date_raw"),
                    *[F.col(f"v.{m}").alias(m) for m in BAR_MEASURES]))
