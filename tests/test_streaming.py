"""Streaming jobs: restart at any point and duplicate files give the batch result."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from barvault.operators import bars as B
from barvault.operators import events as E
from barvault.session import checkpoint_root
from barvault.sources.tables import read_table
from barvault.streaming.bars import current_store, run_stream_bar_ingest
from barvault.streaming.events import current_events, current_table, run_stream_event_ingest


def _split(df, landing: str, parts: int, column: str) -> list[str]:
    """Write ``df`` as ``parts`` files split by ``column`` modulo, returning their folders."""
    folders = []
    for i in range(parts):
        folder = f"{landing}/part-{i}"
        df.filter(F.pmod(F.col(column), F.lit(parts)) == i).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_stream_bar_ingest_equals_batch_across_restarts(spark, sf0001):
    work = f"{checkpoint_root(spark)}/stream-bars-{uuid.uuid4().hex[:8]}"
    replies = read_table(spark, sf0001, "bar_replies")
    base = read_table(spark, sf0001, "daily_bars")
    log = read_table(spark, sf0001, "fetch_log")
    landing = f"{work}/landing"
    parts = _split(replies, f"{work}/staged", 3, "reply_id")
    # First run sees two files; the restart sees the third and a duplicate of the first.
    for i, p in enumerate(parts[:2]):
        spark.read.parquet(p).write.parquet(f"{landing}/f{i}.parquet")
    run_stream_bar_ingest(spark, f"{landing}/*.parquet", base, log, f"{work}/state", f"{work}/cp").awaitTermination()
    spark.read.parquet(parts[2]).write.parquet(f"{landing}/f2.parquet")
    spark.read.parquet(parts[0]).write.parquet(f"{landing}/f3.parquet")
    run_stream_bar_ingest(spark, f"{landing}/*.parquet", base, log, f"{work}/state", f"{work}/cp").awaitTermination()
    streamed = current_store(spark, f"{work}/state", base)
    batch = B.ingest_bars(base, replies)
    assert _rows(streamed, B.BAR_KEY) == _rows(batch.select(*B.BAR_COLUMNS), B.BAR_KEY)


def test_stream_event_ingest_equals_batch_across_restarts(spark, sf0001):
    work = f"{checkpoint_root(spark)}/stream-events-{uuid.uuid4().hex[:8]}"
    reports = read_table(spark, sf0001, "event_reports")
    landing = f"{work}/landing"
    parts = _split(reports, f"{work}/staged", 3, "report_id")
    spark.read.parquet(parts[0]).write.parquet(f"{landing}/f0.parquet")
    run_stream_event_ingest(spark, f"{landing}/*.parquet", f"{work}/state", f"{work}/cp").awaitTermination()
    uid_before = {r["fingerprint"]: r["event_uid"] for r in current_table(spark, f"{work}/state", "events").collect()}
    for i in (1, 2):
        spark.read.parquet(parts[i]).write.parquet(f"{landing}/f{i}.parquet")
    spark.read.parquet(parts[1]).write.parquet(f"{landing}/f3.parquet")
    run_stream_event_ingest(spark, f"{landing}/*.parquet", f"{work}/state", f"{work}/cp").awaitTermination()
    streamed = current_events(spark, f"{work}/state")
    batch = E.event_ingest(reports)
    assert _rows(streamed, ["fingerprint"]) == _rows(batch, ["fingerprint"])
    # Events stored by the first run keep their identity after the restart.
    uid_after = {r["fingerprint"]: r["event_uid"] for r in current_table(spark, f"{work}/state", "events").collect()}
    assert uid_before and all(uid_after[f] == u for f, u in uid_before.items())
    # Evidence and subjects equal the batch results as well.
    ev = current_table(spark, f"{work}/state", "evidence").select(*E.dedupe_evidence(reports).columns)
    assert _rows(ev, ["fingerprint"]) == _rows(E.dedupe_evidence(reports), ["fingerprint"])
    sub = current_table(spark, f"{work}/state", "subjects").select(*E.event_subjects(reports).columns)
    assert _rows(sub, ["fingerprint"]) == _rows(E.event_subjects(reports), ["fingerprint"])
