"""Archive tiers, the approximate daily profile and position replay laws on the sample tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from barvault.operators import bars as B
from barvault.operators import portfolio as P
from barvault.plans.prices import read_both_tiers, run_archive_prices
from barvault.session import checkpoint_root
from barvault.sources.tables import Tables


def test_archive_and_hot_tiers_read_back_to_the_store(spark, sf001):
    t = Tables(spark, sf001)
    store = B.ingest_bars(t.daily_bars, t.bar_replies)
    target = f"{checkpoint_root(spark)}/tiers-{uuid.uuid4().hex[:8]}"
    paths = run_archive_prices(spark, store, target, dt.date(2026, 1, 1))
    back = read_both_tiers(spark, paths).select(*B.BAR_COLUMNS)
    assert back.exceptAll(store).count() == 0 and store.exceptAll(back).count() == 0


def test_archive_runs_repeat_into_one_target_without_losing_bars(spark):
    days = ["20260105", "20260120", "2026-02-03", "bad date", None]
    store = spark.createDataFrame([(c, d, float(i)) for c in ("600123.SH", "000045.SZ") for i, d in enumerate(days)],
                                  "ts_code string, trade_date string, close double")
    target = f"{checkpoint_root(spark)}/tiers-{uuid.uuid4().hex[:8]}"
    archived = []
    # Older than every bar, in mid-month, at the month's end, repeated, and back again.
    for cutoff in [(2020, 1, 1), (2026, 1, 15), (2026, 2, 1), (2026, 2, 1), (2026, 1, 15)]:
        paths = run_archive_prices(spark, store, target, dt.date(*cutoff))
        assert sorted(read_both_tiers(spark, paths).collect(), key=repr) == sorted(store.collect(), key=repr)
        archived.append(spark.read.schema(store.schema).parquet(paths["archive"]).count())
    assert archived == [0, 2, 4, 4, 4]


def test_approx_profile_within_five_percent(spark, sf001):
    bars = Tables(spark, sf001).daily_bars
    approx = B.approx_daily_profile(bars)
    exact = bars.groupBy("trade_date").agg(F.count_distinct("ts_code").alias("exact"))
    worst = (approx.join(exact, "trade_date")
             .select(F.max(F.abs(F.col("approx_codes") - F.col("exact")) / F.col("exact")).alias("w")).first()["w"])
    assert worst <= 0.05


def test_replay_ends_in_the_synced_status(spark, sf001):
    positions = Tables(spark, sf001).broker_positions
    replay = P.replay_position_history(positions)
    last = (replay.groupBy("account_name", "ts_code")
            .agg(F.max_by("status", "as_of_date").alias("replayed")))
    synced = P.position_sync(positions).select("account_name", "ts_code", "status")
    mismatched = last.join(synced, ["account_name", "ts_code"]).filter(F.col("replayed") != F.col("status"))
    assert mismatched.count() == 0
    assert P.position_sync(positions).filter("status = 'OPEN'").groupBy("account_name", "ts_code").count() \
        .filter("count > 1").count() == 0
