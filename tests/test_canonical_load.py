"""Canonical price loads: split loads, replays, lineage, rejects and gaps. Replies are made up for the test."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from barvault.operators import canonical as C
from barvault.plans import canonical
from barvault.session import fresh_folder
from barvault.sources.tables import BAR_REPLIES, INSTRUMENT_IDENTIFIERS, TRADE_CALENDAR, Tables

FIELDS = ["ts_code", "trade_date", "open", "high", "low", "close", "vol", "amount"]


def reply(reply_id, asked, hour, *items, code=0):
    data = (FIELDS, [[*item, *["1.5"] * (8 - len(item))] for item in items]) if code == 0 else None
    return reply_id, "daily", json.dumps({"trade_date": asked}), datetime(2026, 7, 3, hour, tzinfo=timezone.utc), code, "", data


REPLIES = [
    reply(1, "20260701", 1, ["A.SH", "20260701", "1"], ["B.SH", "2026-07-01", "2"], ["Z.SH", "20260701"], ["A.SH", "20260732"]),
    reply(2, "20260702", 2, [" a.sh ", "20260702", "3"], ["B.SH", "20260702", "none"]),
    reply(3, "20260701", 5, ["A.SH", "20260701", "9"], ["B.SH", "20260701", "x"]),
    reply(4, "20260701", 4, ["A.SH", "20260701", "7"]),
    reply(5, "20260703", 6, code=-1),
]


@pytest.fixture(scope="module")
def world(spark):
    def holder(i, uid, code, until=None, delisted=None):
        return i, uid, "P", "EXCHANGE_SYMBOL", code, date(2020, 1, 1), until, True, None, None, "ACTIVE", date(2020, 1, 1), delisted
    identifiers = spark.createDataFrame([holder(1, "ua", "A.SH"), holder(2, "ub", " b.sh"), holder(3, "uc", "C.SH", delisted=date(2026, 7, 1)),
                                         holder(4, "ud", "D.SZ")], INSTRUMENT_IDENTIFIERS)
    calendar = spark.createDataFrame([(f"2026070{d}", x, int(d < 4), None) for d in range(1, 5) for x in ("SSE", "SZSE") if (d, x) != (2, "SZSE")], TRADE_CALENDAR)
    return identifiers, calendar


def load(spark, world, rows, target):
    paths = canonical.run_canonical_load(spark, spark.createDataFrame(rows, BAR_REPLIES), *world, target)
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def test_loads_one_price_per_instrument_with_lineage_rejects_and_gaps(spark, world):
    tables = load(spark, world, REPLIES, fresh_folder(spark, "load"))
    prices = C.newest_prices(tables["market_prices_daily"])
    assert {(r.instrument_uid, r.trade_date.day, r.open, r.reply_id) for r in prices.collect()} == {("ua", 1, 9.0, 3), ("ub", 1, 2.0, 1), ("ua", 2, 3.0, 2)}
    assert {(r.reply_id, r.item_pos, r.reason) for r in tables["quarantine"].collect()} == {
        (1, 3, "code_unknown"), (1, 4, "bad_date"), (2, 2, "missing_measure"), (3, 2, "missing_measure")}
    for key, table in (("run_id", "ingest_runs"), ("raw_artifact_id", "raw_artifacts"), ("source_code", "data_sources")):
        assert prices.join(tables[table], key, "left_anti").count() == 0
    assert {r.trade_date for r in tables["ingest_runs"].collect()} == {"20260701", "20260702"} and tables["raw_artifacts"].count() == 4
    assert {(r.instrument_uid, r.gap_date.day) for r in tables["data_gaps"].collect()} == {("ub", 2), ("uc", 1), ("ud", 1)}


def test_split_late_and_repeated_loads_give_the_same_prices_and_keep_ids(spark, world):
    target = fresh_folder(spark, "load")
    first = {(r.instrument_uid, r.trade_date): r.price_id for r in C.newest_prices(load(spark, world, REPLIES[:2], target)["market_prices_daily"]).collect()}
    load(spark, world, REPLIES[2:3], target)
    tables = load(spark, world, REPLIES[3:], target)
    rows = tables["market_prices_daily"].count()
    again = load(spark, world, REPLIES, target)
    assert again["market_prices_daily"].count() == rows and again["quarantine"].count() == 4 and again["raw_artifacts"].count() == 4
    prices = C.newest_prices(again["market_prices_daily"])
    whole = C.newest_prices(load(spark, world, REPLIES, fresh_folder(spark, "load"))["market_prices_daily"])
    assert sorted(map(tuple, C.as_canonical(prices).collect())) == sorted(map(tuple, C.as_canonical(whole).collect()))
    assert {(r.instrument_uid, r.trade_date): r.price_id for r in prices.collect()} == first and len(set(first.values())) == 3


def test_sample_replies_split_in_two_equal_one_load(spark, sf001):
    t = Tables(spark, sf001)
    middle = t.bar_replies.agg(F.expr("percentile(unix_micros(received_at), 0.5)")).first()[0]
    target = fresh_folder(spark, "load")
    for part in (F.unix_micros("received_at") <= middle, F.unix_micros("received_at") > middle):
        paths = canonical.run_canonical_load(spark, t.bar_replies.filter(part), t.instrument_identifiers, t.trade_calendar, target)
    split = C.as_canonical(canonical.current_prices(spark, paths["market_prices_daily"]))
    whole = canonical.canonical_bar_load(spark, sf001)
    assert split.exceptAll(whole).count() == whole.exceptAll(split).count() == 0 < whole.count()


def test_rolled_back_runs_uncover_earlier_prices_and_lineage_is_whole(spark, world):
    tables = load(spark, world, REPLIES[:1], target := fresh_folder(spark, "load"))
    tables = load(spark, world, REPLIES[1:], target)
    prices, runs = tables["market_prices_daily"], tables["ingest_runs"]
    lineage = C.trace_lineage(C.newest_prices(prices), runs, tables["data_sources"], tables["raw_artifacts"])
    assert lineage.count() == 3 and lineage.filter("started_at is null or source_name is null or content_hash is null").count() == 0
    left = C.newest_prices(C.rollback_runs(prices, runs.filter("trade_date = '20260701'")))
    assert [(r.instrument_uid, r.open) for r in left.collect()] == [("ua", 3.0)]
