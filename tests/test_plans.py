"""Physical-plan checks: the shape of the plans that matter at scale."""

from __future__ import annotations

import datetime as dt

from barvault.operators import migration as MG
from barvault.operators import monitoring as M
from barvault.operators.bars import canonical_bars, ingest_bars
from barvault.operators.studies import event_study as study
from barvault.plans.events import event_study, event_subjects
from barvault.plans.ingest import daily_totals
from barvault.session import fresh_folder
from barvault.sources.tables import BAR_REPLIES, DAILY_BARS, EVENT_REPORTS, Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copy_broadcasts_the_run_table(spark, sf001):
    t = Tables(spark, sf001)
    text = plan(MG.migrate_bars(t.daily_bars, MG.map_symbols(t.daily_bars, t.stock_listings), t.fetch_log))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_gap_detection_broadcasts_the_calendar(spark, sf001):
    t = Tables(spark, sf001)
    text = plan(M.detect_gaps(t.daily_bars, MG.map_symbols(t.daily_bars, t.stock_listings), t.trade_calendar))
    assert "BroadcastExchange" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = daily_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "open" not in text.split("ReadSchema")[1].split("\n")[0]


def test_no_python_udf_outside_json_checks(spark, sf001):
    text = plan(event_subjects(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_event_price_reaction_uses_no_range_join(spark, sf001):
    from barvault.plans.events import event_price_reaction
    text = plan(event_price_reaction(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_event_study_ingests_its_bars_once(spark):
    """Bars and reports made up for the test, with a missing code, a missing close and repeated rows."""
    root = fresh_folder(spark, "tables")
    closes = {"A.SH": [10.0, 11.0, None, 12.0, 13.0], "B.SH": [5.0, 5.0, 6.0, 6.0, 7.0], None: [1.0, 2.0, 2.0, 3.0, 3.0]}
    bars = [(code, f"2026070{day}", *[None] * 3, close, *[None] * 5) for code, prices in closes.items() for day, close in enumerate(prices, 1)]
    reports = [(i, "S", "NEWS", None, None, None, "h", kind, f"2026-07-0{i}T00:00:00", "UTC", code, None, None, "t", None, None, dt.datetime(2026, 7, 1))
               for i, (kind, code) in enumerate([("DIVIDEND", "A.SH"), (None, "B.SH"), ("SPLIT", "B.SH"), ("SPLIT", None)], 1)]
    for name, rows, schema in (("daily_bars", bars * 2, DAILY_BARS), ("bar_replies", [], BAR_REPLIES), ("event_reports", reports * 2, EVENT_REPORTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    t = Tables(spark, root)
    found = event_study(spark, root, (1, 2))
    assert "daily_bars" not in plan(found) and "bar_replies" not in plan(found)
    expected = study(t.event_reports, canonical_bars(ingest_bars(t.daily_bars, t.bar_replies)), (1, 2))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
