"""Bar ingest on made-up provider replies, checked against a brute-force replay in Python."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row

from barvault.operators import bars as B
from barvault.sources.tables import BAR_REPLIES, DAILY_BARS, BAR_MEASURES

T0 = dt.datetime(2026, 8, 17, 9, 0, 0)


def reply(rid, received, fields, items, code=0, date="20260817"):
    data = None if items is None else Row(fields=fields, items=items)
    return (rid, "daily", json.dumps({"trade_date": date, "offset": 0, "limit": 6000}),
            T0 + dt.timedelta(hours=received), code, "", data)


# Made-up replies: reordered fields, a reply without the change fields, a non-numeric value,
# a code twice in one reply, an error reply, a file landed twice and a late correction that
# arrives with an older received_at than a later file.
FULL = ["ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]
SHUFFLED = ["close", "ts_code", "vol", "trade_date", "amount", "open", "low", "high"]
REPLIES = [
    reply(1, 0, FULL, [["600000.SH", "20260817", "10", "11", "9.5", "10.5", "10", "0.5", "5", "1000", "10000"],
                       ["000001.SZ", "20260817", "8", "8.2", "7.9", "8.1", "8", "0.1", "1.25", "500", "4000"]]),
    reply(2, 2, SHUFFLED, [["10.7", "600000.SH", "1200", "20260817", "12600", "10.1", "9.9", "10.8"],
                           ["n/a", "830001.BJ", "300", "20260817", "900", "3", "2.9", "3.1"],
                           ["3.05", "830001.BJ", "310", "20260817", "920", "3", "2.9", "3.1"]]),
    reply(2, 2, SHUFFLED, [["10.7", "600000.SH", "1200", "20260817", "12600", "10.1", "9.9", "10.8"],
                           ["n/a", "830001.BJ", "300", "20260817", "900", "3", "2.9", "3.1"],
                           ["3.05", "830001.BJ", "310", "20260817", "920", "3", "2.9", "3.1"]]),
    reply(3, 1, FULL, [["000001.SZ", "20260817", None, "8.3", "7.9", "8.2", "8", "0.2", "2.5", "510", "4100"],
                       ["", "20260817", "1", "1", "1", "1", "1", "0", "0", "1", "1"],
                       ["600000.SH", None, "1", "1", "1", "1", "1", "0", "0", "1", "1"]]),
    reply(4, 3, None, None, code=40203),
    reply(5, 4, FULL, [["600000.SH", "2026-08-17", "10", "11", "9", "10", "10", "0", "0", "1", "1"]]),
]
LEGACY = [("600000.SH", "20260817", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0, 1.0),
          ("600000.SH", "20260814", 9.0, 9.5, 8.5, 9.2, 9.0, 0.2, 2.2, 900.0, 8000.0)]


def brute_force(legacy, replies):
    """Replay replies in (received_at, reply_id, item order) with plain Python dictionaries."""
    store = {(r[0], r[1]): dict(zip(BAR_MEASURES, r[2:])) for r in legacy}
    seen = set()
    for rid, _, _, received, code, _, data in sorted(replies, key=lambda r: (r[3], r[0])):
        if code != 0 or data is None or rid in seen:
            continue
        seen.add(rid)
        for item in data.items:
            values = dict(zip(data.fields, item))
            code_, date_ = values.get("ts_code"), values.get("trade_date")
            if not code_ or not date_:
                continue

            def num(v):
                try:
                    return float(v)
                except (TypeError, ValueError):
                    return None
            store[(code_, date_)] = {m: num(values.get(m)) for m in BAR_MEASURES}
    return {k: tuple(v[m] for m in BAR_MEASURES) for k, v in store.items()}


def as_dict(df):
    return {(r["ts_code"], r["trade_date"]): tuple(r[m] for m in BAR_MEASURES) for r in df.collect()}


def test_ingest_matches_brute_force(spark):
    replies = spark.createDataFrame(REPLIES, BAR_REPLIES)
    legacy = spark.createDataFrame(LEGACY, DAILY_BARS)
    assert as_dict(B.ingest_bars(legacy, replies)) == brute_force(LEGACY, REPLIES)


def test_decode_keeps_code_twice_and_skips_blank_keys(spark):
    decoded = B.decode_payloads(spark.createDataFrame(REPLIES, BAR_REPLIES)).collect()
    keys = sorted((r["reply_id"], r["item_pos"]) for r in decoded)
    assert keys == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (5, 1)]
    bj = [r for r in decoded if r["ts_code"] == "830001.BJ" and r["item_pos"] == 2][0]
    assert bj["close"] is None and bj["pre_close"] is None and bj["vol"] == 300.0
    failed = B.failed_replies(spark.createDataFrame(REPLIES, BAR_REPLIES)).collect()
    assert [(r["reply_id"], r["code"]) for r in failed] == [(4, 40203)]


def test_rerun_and_file_split_change_nothing(spark):
    replies = spark.createDataFrame(REPLIES, BAR_REPLIES)
    legacy = spark.createDataFrame(LEGACY, DAILY_BARS)
    once = B.apply_replies(legacy, B.decode_payloads(replies))
    twice = B.apply_replies(once, B.decode_payloads(replies))
    assert as_dict(once) == as_dict(twice)
    # Apply the newest file first and the older ones afterwards: the store remembers the
    # order of the bar that wrote each key, so the result is the same.
    late_first = B.apply_replies(legacy, B.decode_payloads(replies.filter("reply_id = 5")))
    rest = B.apply_replies(late_first, B.decode_payloads(replies.filter("reply_id <> 5")))
    assert as_dict(rest) == as_dict(once)


def test_lineage_names_the_last_writer(spark):
    replies = spark.createDataFrame(REPLIES, BAR_REPLIES)
    legacy = spark.createDataFrame(LEGACY, DAILY_BARS)
    got = {(r["ts_code"], r["trade_date"]): (r["origin"], r["reply_id"], r["item_pos"])
           for r in B.bar_lineage(legacy, replies).collect()}
    assert got[("600000.SH", "20260817")] == ("FEED", 2, 1)
    assert got[("830001.BJ", "20260817")] == ("FEED", 2, 3)
    assert got[("600000.SH", "20260814")] == ("LEGACY", None, None)
    assert got[("600000.SH", "2026-08-17")] == ("FEED", 5, 1)


def test_watchlist_lines_are_read_like_the_ingest(spark):
    lines = spark.createDataFrame(
        [("w", 1, "600000.SH"), ("w", 2, "# comment"), ("w", 3, "   "), ("w", 4, "\t000001.SZ 　"),
         ("w", 5, " #830001.BJ"), ("w", 6, "600000.sh"), ("w", 7, "600000.SH"), ("w", 8, "")],
        "watchlist_name string, line_no int, line string")
    got = sorted((r["ts_code"], r["line_no"]) for r in B.watchlist_codes(lines).collect())
    assert got == [("#830001.BJ", 5), ("000001.SZ", 4), ("600000.SH", 1), ("600000.SH", 7), ("600000.sh", 6)]


def test_latest_trade_date_falls_back_to_the_probe(spark):
    bars = spark.createDataFrame([("000001.SZ", "20260720", *[1.0] * 9), ("000001.SZ", "20260801", *[1.0] * 9)],
                                 DAILY_BARS)
    closed = spark.createDataFrame([("20260823", "SSE", 0, None)], "cal_date string, exchange string, is_open int, "
                                   "pretrade_date string")
    none = closed.limit(0)
    as_of = dt.date(2026, 8, 23)
    assert B.latest_trade_date(closed, bars, as_of).collect()[0].asDict() == {"trade_date": "20260801",
                                                                             "method": "probe"}
    # No SSE rows at all: the probe covers the 20 days ending at as_of instead.
    assert B.latest_trade_date(none, bars, as_of).collect() == []
    opened = spark.createDataFrame([("20260821", "SSE", 1, None)], closed.schema)
    assert B.latest_trade_date(opened, bars, as_of).collect()[0]["method"] == "calendar"


def test_incremental_ingest_rewrites_only_touched_months_and_equals_full(spark, sf001):
    import os
    import uuid

    from barvault.plans.ingest import run_incremental_ingest, write_store
    from barvault.session import checkpoint_root
    from barvault.sources.tables import read_table

    work = f"{checkpoint_root(spark)}/incremental-{uuid.uuid4().hex[:8]}"
    store = f"{work}/store"
    bars = read_table(spark, sf001, "daily_bars")
    replies = read_table(spark, sf001, "bar_replies")
    first, later = replies.filter("reply_id % 2 = 1"), replies.filter("reply_id % 2 = 0")
    write_store(B.apply_replies(bars, B.decode_payloads(first), with_lineage=True), store)

    def files_before_june():
        local = store.replace("file:", "")
        return sorted(f"{d}/{f}" for d in os.listdir(local) if d.startswith("trade_month=m") and d < "trade_month=m202606"
                      for f in os.listdir(f"{local}/{d}") if f.endswith(".parquet"))

    untouched_before = files_before_june()
    run_incremental_ingest(spark, store, later, f"{work}/staging")
    got = spark.read.parquet(store).select(*B.BAR_COLUMNS)
    full = B.ingest_bars(bars, replies)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    # Months before the later replies' span keep their original files.
    assert untouched_before and files_before_june() == untouched_before
