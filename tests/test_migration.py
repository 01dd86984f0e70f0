"""The gated legacy migration on five codes over two days, one of them suspended on the second, and injected faults."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barvault.operators import migration as MG
from barvault.operators import reconcile as R
from barvault.plans.migration import run_legacy_migration
from barvault.session import checkpoint_root
from barvault.sources.tables import DAILY_BARS, FETCH_LOG, STOCK_LISTINGS

DATES = ["20260302", "20260303"]
# Fetched after midnight local time, then on the evening of the day itself.
FETCHED = {"20260302": "2026-03-03T00:40:05", "20260303": "2026-03-03T17:05:00"}
# Invented closes per date; the second code is suspended on the second day.
CLOSES = {"600123.SH": (8.2, 8.61), "000045.SZ": (15.0, None), "830012.BJ": (3.3, 3.1), "300777.SZ": (41.0, 41.0),
          "688321.SH": (120.5, 99.9)}
CODES = list(CLOSES)


def fixture_bars():
    rows = []
    for i, (code, closes) in enumerate(CLOSES.items()):
        before = closes[0]
        for day, close in zip(DATES, closes):
            if close is not None:
                vol = 300.0 + 50 * i
                rows.append((code, day, before, max(before, close) + 0.1, min(before, close) - 0.1, close, before,
                             close - before, 100 * (close / before - 1), vol, vol * close / 10))
                before = close
    return rows


def write_tables(spark, root, bars=None, listings=None, log=None):
    bars = fixture_bars() if bars is None else bars
    listings = [(c, f"Company {c[:6]}", "20100101") for c in CODES] if listings is None else listings
    log = [(d, FETCHED[d], 5, None) for d in DATES] if log is None else log
    spark.createDataFrame(bars, DAILY_BARS).write.parquet(f"{root}/daily_bars.parquet")
    spark.createDataFrame(listings, STOCK_LISTINGS).write.parquet(f"{root}/stock_listings.parquet")
    spark.createDataFrame(log, FETCH_LOG).write.parquet(f"{root}/fetch_log.parquet")


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/migration-test-{uuid.uuid4().hex[:8]}"


def gates(spark, paths):
    return {r["gate"]: r["violations"] for r in spark.read.parquet(paths["gates"]).collect()}


def test_clean_fixture_passes_every_gate_and_commits(spark, folder):
    write_tables(spark, f"{folder}/src")
    paths = run_legacy_migration(spark, f"{folder}/src", f"{folder}/out")
    assert all(v == 0 for v in gates(spark, paths).values()), gates(spark, paths)
    out = paths["canonical"]
    assert spark.read.parquet(f"{out}/_COMMITTED").count() == 1
    prices = spark.read.parquet(f"{out}/market_prices_daily")
    assert prices.count() == 9
    assert prices.filter(F.col("run_id").isNull() | F.col("instrument_uid").isNull()).count() == 0
    runs = {r["trade_date"]: r["started_at"] for r in spark.read.parquet(f"{out}/ingest_runs").collect()}
    assert runs["20260302"] == dt.datetime(2026, 3, 2, 16, 40, 5)
    totals = {r["trade_date"]: (r["bar_count"], r["sum_vol"]) for r in
              spark.read.parquet(paths["daily_bars"]).groupBy("trade_date").agg(
                  F.count(F.lit(1)).alias("bar_count"), F.sum("vol").alias("sum_vol")).collect()}
    assert totals["20260302"] == (5, 2000.0)


@pytest.mark.parametrize("fault,gate", [
    ("missing_listing", "mapping_complete"),
    ("unknown_suffix", "mapping_complete"),
    ("duplicate_listing", "listings_valid"),
    ("null_measure", "values_complete"),
    ("missing_log", "runs_complete"),
])
def test_each_fault_trips_its_gate_and_nothing_is_written(spark, folder, fault, gate):
    bars, listings, log = fixture_bars(), None, None
    if fault == "missing_listing":
        listings = [(c, f"Company {c[:6]}", "20100101") for c in CODES[:-1]]
    elif fault == "unknown_suffix":
        bars = bars + [("12345.XX", "20260302", *[1.0] * 9)]
        listings = [(c, "Co", "20100101") for c in CODES + ["12345.XX"]]
    elif fault == "duplicate_listing":
        listings = [(c, f"Company {c[:6]}", "20100101") for c in CODES] + [(CODES[0], "Other name", "2010-01-01")]
    elif fault == "null_measure":
        bars = [b if b[0] != "830012.BJ" or b[1] != "20260303" else (*b[:5], None, *b[6:]) for b in bars]
    elif fault == "missing_log":
        log = [(d, FETCHED[d], 4, None) for d in DATES[:-1]]
    write_tables(spark, f"{folder}/src", bars, listings, log)
    paths = run_legacy_migration(spark, f"{folder}/src", f"{folder}/out")
    result = gates(spark, paths)
    assert result[gate] > 0, result
    assert "canonical" not in paths


def test_snapshot_is_unaffected_by_later_source_writes(spark, folder):
    write_tables(spark, f"{folder}/src")
    paths = run_legacy_migration(spark, f"{folder}/src", f"{folder}/out")
    before = spark.read.parquet(paths["daily_bars"]).count()
    spark.createDataFrame([("600123.SH", "20260304", *[1.0] * 9)], DAILY_BARS).write.mode("append").parquet(
        f"{folder}/src/daily_bars.parquet")
    assert spark.read.parquet(paths["daily_bars"]).count() == before == 9


def test_manifest_digest_ignores_order_and_split_but_sees_changes(spark):
    bars = spark.createDataFrame(fixture_bars(), DAILY_BARS)
    log = spark.createDataFrame([(d, FETCHED[d], 4, None) for d in DATES], FETCH_LOG)
    h1 = MG.snapshot_manifest(bars, log).first()["content_hash"]
    h2 = MG.snapshot_manifest(bars.repartition(7).orderBy(F.rand(3)), log.repartition(2)).first()["content_hash"]
    changed = bars.withColumn("close", F.when(F.col("ts_code") == "688321.SH", F.col("close") + 0.01)
                              .otherwise(F.col("close")))
    h3 = MG.snapshot_manifest(changed, log).first()["content_hash"]
    assert h1 == h2 and h1 != h3
    m = MG.snapshot_manifest(bars, log).first()
    assert (m["row_count"], m["distinct_trade_dates"], m["distinct_ts_codes"], m["fetch_log_count"]) == (9, 2, 5, 2)
    assert m["ts_code_suffixes"] == ["BJ", "SH", "SZ"]
    assert m["latest_fetch_time_raw"] == "2026-03-03T17:05:00"


def test_reconcile_totals_reports_a_changed_sum(spark):
    bars = spark.createDataFrame(fixture_bars(), DAILY_BARS)
    listings = spark.createDataFrame([(c, "Co", "20100101") for c in CODES], STOCK_LISTINGS)
    log = spark.createDataFrame([(d, FETCHED[d], 4, None) for d in DATES], FETCH_LOG)
    copy = R.canonical_copy(MG.migrate_bars(bars, MG.map_symbols(bars, listings), log))
    assert R.reconcile_totals(bars, copy).filter(~F.col("passed")).count() == 0
    tampered = copy.withColumn("volume", F.when(F.col("trade_date_raw") == "20260303", F.col("volume") * 1.001)
                               .otherwise(F.col("volume")))
    bad = R.reconcile_totals(bars, tampered).filter(~F.col("passed")).collect()
    assert [r["trade_date"] for r in bad] == [dt.date(2026, 3, 3)]
