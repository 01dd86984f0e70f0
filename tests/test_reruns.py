"""Writing jobs run again with new, late, corrected and repeated input. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from barvault.operators import bars as B
from barvault.operators import events as E
from barvault.operators import monitoring as M
from barvault.operators import portfolio as P
from barvault.operators import prices as PR
from barvault.plans import events, ingest, migration, portfolio, screener
from barvault.plans.prices import read_both_tiers, run_archive_prices
from barvault.session import fresh_folder
from barvault.sources.tables import BAR_REPLIES, BROKER_POSITIONS, EVENT_REPORTS, FETCH_LOG, SCHEMAS, Tables
from barvault.streaming.bars import run_stream_bar_ingest
from barvault.streaming.events import TABLES, current_events, current_table, merge_report_batch, run_stream_event_ingest
from barvault.streaming.state import VersionedState

UTC = dt.timezone.utc
BARS = SCHEMAS["daily_bars"]


def bar(code, day, close):
    return (code, day, *[None] * 3, close, *[None] * 5)


def reply(reply_id, hour, *codes, day="20260701", code=0, data=True):
    items = (["ts_code", "trade_date", "close"], [[c, day, "1"] for c in codes]) if data else None
    return reply_id, "daily", json.dumps({"trade_date": day}), dt.datetime(2026, 7, 2, hour, tzinfo=UTC), code, "", items


def report(report_id, when, hour, source="S", zone="UTC"):
    return (report_id, source, "NEWS", None, None, None, "h", "DIVIDEND", when, zone, "A.SH", None, None, f"title {report_id}", None, None,
            dt.datetime(2026, 7, 1, hour, tzinfo=UTC))


def test_bar_corrected_after_archiving_reads_back_corrected(spark):
    target = fresh_folder(spark, "tiers")
    for close in (1.0, 9.0, 9.0):
        store = spark.createDataFrame([bar("A.SH", "20250102", close), bar("A.SH", "20260102", None)], BARS)
        paths = run_archive_prices(spark, store, target, dt.date(2026, 1, 1))
        assert {(r.trade_date, r.close) for r in read_both_tiers(spark, paths).collect()} == {("20250102", close), ("20260102", None)}


def test_older_batch_does_not_overwrite_newer_prices(spark):
    current = PR.legacy_prices(spark.createDataFrame([], BARS))
    newer, older = (PR.feed_batch(spark.createDataFrame([r], BAR_REPLIES)) for r in (reply(2, 9, "A.SH"), reply(1, 3, "A.SH")))
    both = PR.upsert_prices(PR.upsert_prices(current, newer), older.withColumn("close", F.lit(5.0))).first()
    assert (both.close, both.loaded_at.hour, both.first_loaded_at.hour) == (1.0, 9, 3)


def test_event_rerun_keeps_stored_events_ids_and_first_source(spark):
    landing = fresh_folder(spark, "landing")

    def run(name, rows, previous):
        spark.createDataFrame(rows, EVENT_REPORTS).write.parquet(f"{landing}/{name}")
        paths = events.run_event_ingest(spark, f"{landing}/{name}", fresh_folder(spark, "events"), previous)
        return paths, {r.event_time.day: r for r in spark.read.parquet(paths["events"]).collect()}

    first, before = run("a", [report(1, "2026-07-01T00:00:00", 5, "FIRST"), report(2, "2026-07-02T00:00:00", 5)], None)
    second, after = run("b", [report(3, "2026-07-01T00:00:00", 9, "LATER"), report(2, "2026-07-02T00:00:00", 5), report(4, "2026-07-03T00:00:00", 5)], first)
    assert {d: after[d].event_uid for d in before} == {d: r.event_uid for d, r in before.items()} and set(after) == {1, 2, 3}
    assert (after[1].discovered_by_source, after[1].report_count, after[2].report_count) == ("FIRST", 2, 1)


def test_event_ingest_takes_first_reports_of_its_evidence_from_stored_events(spark, monkeypatch):
    landing, plans = fresh_folder(spark, "landing"), []
    evidence = E.evidence_from_usable

    def watched(*given):
        plans.append((made := evidence(*given))._jdf.queryExecution().executedPlan().toString())
        return made

    monkeypatch.setattr(E, "evidence_from_usable", watched)
    early = report(4, "2026-07-01T00:00:00", 3, "EARLY")
    rows = [report(1, "2026-07-01T00:00:00", 5), report(2, "2026-07-01T00:00:00", 5, "LATER"), early, early, report(3, None, 5), report(5, "no time", 5)]
    spark.createDataFrame([*rows, report(6, None, 4)], EVENT_REPORTS).write.parquet(landing)
    paths = events.run_event_ingest(spark, landing, fresh_folder(spark, "events"))
    assert plans[0].count("/facts") == 1 and "BroadcastHashJoin" not in plans[0]
    stored = spark.read.parquet(paths["evidence"])
    assert {(r.report_id, r.is_primary) for r in stored.collect()} == {(1, False), (2, False), (4, True), (6, True)}
    alone = E.dedupe_evidence(spark.read.schema(EVENT_REPORTS).parquet(landing))
    assert sorted(map(str, stored.collect())) == sorted(map(str, alone.collect()))


def test_event_stream_starts_with_unusable_reports(spark):
    work = fresh_folder(spark, "stream")
    batches = [[report(1, "no time", 5), report(2, "2026-07-02T00:00:00", 5, zone="Mars/Olympus")], [report(3, "2026-07-02T00:00:00", 5)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT_REPORTS).coalesce(1).write.parquet(f"{work}/landing/f{i}.parquet")
        run_stream_event_ingest(spark, f"{work}/landing/*.parquet", f"{work}/state", f"{work}/cp").awaitTermination()
        assert current_events(spark, f"{work}/state").count() == i


def test_event_stream_leaves_files_of_earlier_batches(spark):
    work = fresh_folder(spark, "stream")
    batches = [[report(1, "2026-07-02T00:00:00", 5), report(2, "2026-07-03T00:00:00", 5)],
               [report(3, "2026-07-02T00:00:00", 9), report(2, "2026-07-03T00:00:00", 5)], [report(4, "2026-07-02T00:00:00", 3, "EARLIER")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT_REPORTS).coalesce(1).write.parquet(f"{work}/landing/f{i}.parquet")
        run_stream_event_ingest(spark, f"{work}/landing/*.parquet", f"{work}/state", f"{work}/cp").awaitTermination()
        stored = set(Path(f"{work}/state").rglob("part-*.parquet"))
        assert i == 0 or before <= stored
        before = stored
    events = {r.event_time.day: r for r in current_events(spark, f"{work}/state").collect()}
    assert (events[2].report_count, events[2].discovered_by_source, events[2].source_count, events[3].report_count) == (3, "EARLIER", 2, 1)


def test_event_stream_takes_small_files_together(spark):
    work = fresh_folder(spark, "stream")
    for i in range(3):
        spark.createDataFrame([report(i, "2026-07-02T00:00:00", 5)], EVENT_REPORTS).coalesce(1).write.parquet(f"{work}/landing/f{i}.parquet")
    run_stream_event_ingest(spark, f"{work}/landing/*.parquet", f"{work}/state", f"{work}/cp").awaitTermination()
    assert VersionedState(spark, f"{work}/state").attempts().count() == 1


def test_event_stream_counts_repeated_reports_once_by_their_ids_alone(spark):
    state = VersionedState(spark, fresh_folder(spark, "stream"))
    a, b, bad = report(1, "2026-07-02T00:00:00", 5), report(2, "2026-07-02T00:00:00", 6), report(3, "no time", 5)
    for epoch, rows in enumerate([[a, a, bad, bad], [], [b, a, b], [a]]):
        merge_report_batch(state, spark.createDataFrame(rows, EVENT_REPORTS), epoch)
    for table, column in (("events", "report_count"), ("evidence", "copies"), ("subjects", "n_reports")):
        assert sum(r[column] for r in current_table(spark, state.root, table).collect()) == 2
    assert spark.read.parquet(f"{state.root}/*/quarantine").count() == 2
    assert set(spark.read.parquet(f"{state.root}/report_index").columns) == {"report_id", "row", "repeated", "batch"}


def test_event_stream_goes_on_from_an_index_of_whole_reports(spark):
    state, rows = VersionedState(spark, fresh_folder(spark, "stream")), [report(1, "2026-07-02T00:00:00", 5), report(2, "2026-07-02T00:00:00", 6)]
    seen = E.usable_reports(spark.createDataFrame(rows[:1], EVENT_REPORTS))
    for table, df in (("report_index", seen), *((name, parts(seen)) for name, (parts, _) in TABLES.items())):
        state.append("v0", table, df)
    state.commit(0, "v0")
    merge_report_batch(state, spark.createDataFrame(rows, EVENT_REPORTS), 1)
    assert [r.report_count for r in current_events(spark, state.root).collect()] == [2]


def test_fetch_log_of_a_stream_does_not_depend_on_landing_order(spark):
    work = fresh_folder(spark, "stream")
    base, log = spark.createDataFrame([], BARS), spark.createDataFrame([("20260701", "old", 7, "kept note")], FETCH_LOG)
    for i, row in enumerate([reply(2, 9, "A.SH", "B.SH"), reply(1, 3, "B.SH", "C.SH")]):
        spark.createDataFrame([row], BAR_REPLIES).coalesce(1).write.parquet(f"{work}/landing/f{i}.parquet")
        run_stream_bar_ingest(spark, f"{work}/landing/*.parquet", base, log, f"{work}/state", f"{work}/cp").awaitTermination()
    assert [tuple(r) for r in VersionedState(spark, f"{work}/state").read("fetch_log").collect()] == [("20260701", "2026-07-02T17:00:00", 3, "kept note")]


def test_watchlist_counts_and_default_date_of_an_ingest(spark, sf0001):
    t = Tables(spark, sf0001)
    code = B.decode_payloads(t.bar_replies).first()["ts_code"]
    lists = fresh_folder(spark, "lists")
    spark.createDataFrame([("w", 1, code)], SCHEMAS["watchlist_lines"]).write.parquet(f"{lists}/watchlist_lines.parquet")
    paths = ingest.run_daily_ingest(spark, sf0001, fresh_folder(spark, "ingest"), watchlist_root=lists)
    health = spark.read.parquet(paths["health"]).collect()
    latest = ingest.latest_trade_date(spark, sf0001).first()["trade_date"]
    assert [r.trade_date for r in health] in ([latest], []) and all(r.loaded <= 1 and r.thin for r in health)
    fetched = B.fetched_codes(spark.createDataFrame([reply(1, 1, "A.SH", "B.SH"), reply(2, 1, day="20260702")], BAR_REPLIES), spark.createDataFrame([("B.SH",)], "ts_code string"))
    assert {(r.trade_date, r.loaded) for r in B.fetched_dates(fetched).collect()} == {("20260701", 1), ("20260702", 0)}


def test_successful_call_without_data_is_no_failure(spark):
    replies = spark.createDataFrame([reply(1, 1, data=False), reply(2, 2, code=5, data=False)], BAR_REPLIES)
    row = M.ingest_status(replies, spark.range(0), dt.datetime(2026, 7, 3, tzinfo=UTC)).first()
    assert (row.successes, row.failures) == (1, 1)


def test_position_sync_keeps_what_an_earlier_sync_knew(spark, sf001):
    exports = Tables(spark, sf001).broker_positions
    whole = P.position_sync(exports)
    newest = exports.withColumn("d", B.parse_date(F.col("as_of_date")))
    last = newest.groupBy("account_name").agg(F.max("d").alias("last"))
    older, newer = (newest.join(last, "account_name").filter(c).select(*exports.columns) for c in ("d < last", "d = last"))
    landing = fresh_folder(spark, "exports")
    newer.write.parquet(landing)
    paths = portfolio.run_position_sync(spark, landing, fresh_folder(spark, "sync"), synced=P.position_sync(older))
    again = spark.read.parquet(paths["positions"])
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0 < whole.filter("status = 'CLOSED'").count()
    assert spark.read.schema(BROKER_POSITIONS).parquet(landing).count() < exports.count()


def test_screener_weeks_go_into_one_target(spark, sf001):
    metrics, target = f"{sf001}/screen_metrics.parquet", fresh_folder(spark, "screener")
    dates = [r[0] for r in Tables(spark, sf001).screen_metrics.select("as_of_date").distinct().orderBy("as_of_date").collect()]
    for day in (dates[-2], dates[-1], dates[-1]):
        paths = screener.run_screener_refresh(spark, metrics, target, day)
    assert sorted(r.as_of_date for r in spark.read.parquet(paths["summary"]).collect()) == dates[-2:]
    history = spark.read.parquet(paths["history"])
    assert history.count() == history.select("as_of_date", "ticker").distinct().count() > 0
    assert spark.read.json(paths["document"]).first()["date"] == str(dates[-1])


def test_identifier_revisions_of_one_day_are_decided(spark):
    day = dt.date(2026, 1, 1)
    history = spark.createDataFrame([("A", "old", day, None)], "ts_code string, name string, valid_from date, valid_to date")
    changes = spark.createDataFrame([("A", "b", day), ("A", "c", day), ("A", "d", dt.date(2026, 2, 1))], "ts_code string, name string, valid_from date")
    rows = P.revise_identifiers(history, changes, ["ts_code"]).orderBy("valid_from").collect()
    assert [(r.name, r.valid_to) for r in rows] == [("c", dt.date(2026, 1, 31)), ("d", None)]


def test_corrected_subjects_replace_all_links_of_their_event(spark):
    schema = "fingerprint string, ts_code string, role string, n_reports long"
    stored = spark.createDataFrame([("e1", "A", "PRIMARY", 3), ("e1", "B", "RELATED", 1), ("e2", "A", "PRIMARY", 1)], schema)
    fixed = E.correct_subjects(stored, spark.createDataFrame([("e1", "C", "PRIMARY")], "fingerprint string, ts_code string, role string"))
    assert {(r.fingerprint, r.ts_code) for r in fixed.collect()} == {("e1", "C"), ("e2", "A")}


def test_lineage_audit_finds_each_injected_fault(spark, sf0001):
    target = fresh_folder(spark, "lineage")
    canonical, snap = migration.write_for_audit(spark, sf0001, target)
    assert all(r.passed for r in migration.audit_stored_lineage(spark, canonical, snap).collect() if r.check_name != "timezone_confirmed")
    manifest = spark.read.parquet(snap["manifest"]).first()
    assert sum(v["rows"] for v in manifest["by_date"].values()) == manifest["row_count"]

    def tampered(name, change):
        """A copy of the canonical tables in which one table is changed."""
        copy = fresh_folder(spark, "tampered")
        for table in ("market_prices_daily", "ingest_runs", "instruments", "entities"):
            rows = spark.read.parquet(f"{canonical}/{table}")
            (change(rows) if table == name else rows).write.parquet(f"{copy}/{table}")
        return copy

    faults = {
        "run_exists": tampered("ingest_runs", lambda df: df.limit(0)), "instrument_exists": tampered("instruments", lambda df: df.limit(1)),
        "entity_exists": tampered("entities", lambda df: df.limit(1)),
        "artifact_exists": tampered("market_prices_daily", lambda df: df.withColumn("raw_artifact_id", F.lit(None).cast("string"))),
        "timezone_confirmed": tampered("ingest_runs", lambda df: df.withColumn("error", F.lit("zone_unknown")))}
    for name, folder in faults.items():
        assert name in {r.check_name for r in migration.audit_stored_lineage(spark, folder, snap).collect() if not r.passed}
    changed = fresh_folder(spark, "changed-bars")
    spark.read.parquet(snap["daily_bars"]).withColumn("close", F.col("close") + 1).write.parquet(changed)
    failed = {r.check_name for r in migration.audit_stored_lineage(spark, canonical, {**snap, "daily_bars": changed}).collect() if not r.passed}
    assert "content_hash_matches" in failed


def test_source_ranks_of_the_catalog_are_unique(spark, sf0001):
    links = migration.catalog_seeds(spark, sf0001)["dataset_sources"]
    assert links.filter("priority_rank is null").count() == 0
    assert links.groupBy("dataset_code", "priority_rank").count().filter("count > 1").count() == 0
