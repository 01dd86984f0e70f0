"""Event jobs: merge reports into events, evidence and subjects, and the views over them.

``run_event_ingest`` is the writing job: it reads a landing folder of
reports with a declared schema, quarantines reports whose time cannot be
resolved, and merges the rest into the event table, keeping the identity and
first source of events already stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import analyses as A
from barvault.operators import events as E
from barvault.operators import studies
from barvault.operators.bars import canonical_bars, ingest_bars, watchlist_codes
from barvault.operators.portfolio import open_positions
from barvault.session import fresh_folder
from barvault.sources.stores import append_missing
from barvault.sources.tables import EVENT_REPORTS, Tables, read_table, table_path

DEFAULT_EXPOSURE_AS_OF = date(2026, 8, 31)


def run_event_ingest(spark: SparkSession, landing: str, target: str, previous: dict[str, str] | None = None) -> dict[str, str]:
    """Read reports landed below ``landing`` and write events, evidence, subjects, quarantine.

    Report facts (time resolved, fingerprint computed) are written once and read
    back, so the raw reports are parsed a single time for all four outputs.
    ``previous`` are the paths that an earlier run returned: its facts gain the
    reports they lack, its events stay and keep their ``event_uid``, and their first
    source stays the one that saw them first.
    """
    reports = spark.read.schema(EVENT_REPORTS).parquet(landing)
    paths = {n: f"{target}/{n}" for n in ("facts", "events", "evidence", "subjects", "quarantine")}
    if previous is not None:
        paths["facts"] = previous["facts"]
    append_missing(spark, E.with_facts(reports), paths["facts"], ["report_id"])
    facts = spark.read.parquet(paths["facts"])
    (facts.filter(~F.col("usable"))
     .select("report_id", "source_code", "event_time", "event_timezone", "quarantine_reason")
     .write.mode("errorifexists").parquet(paths["quarantine"]))
    usable = facts.filter("usable")
    events = E.events_from_usable(usable)
    if previous is None:
        events = events.withColumn("event_uid", F.expr("uuid()"))
    else:
        uids = spark.read.parquet(previous["events"]).select("fingerprint", F.col("event_uid").alias("old_uid"))
        events = (events.join(uids, "fingerprint", "left")
                  .withColumn("event_uid", F.coalesce("old_uid", F.expr("uuid()"))).drop("old_uid"))
    events.write.mode("errorifexists").parquet(paths["events"])
    E.evidence_from_usable(usable, spark.read.parquet(paths["events"])).write.mode("errorifexists").parquet(paths["evidence"])
    E.subjects_from_usable(usable).write.mode("errorifexists").parquet(paths["subjects"])
    return paths


def event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the event job over the report table and return the written events."""
    paths = run_event_ingest(spark, table_path(root, "event_reports"), fresh_folder(spark, "event-ingest"))
    return spark.read.parquet(paths["events"]).select(*E.EVENT_COLUMNS)


def dedupe_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Evidence rows per event, source and evidence key, with the kept report, copies and the primary flag."""
    return E.dedupe_evidence(read_table(spark, root, "event_reports"))


def event_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subject codes of each event by role, with how many usable reports state each link."""
    return E.event_subjects(read_table(spark, root, "event_reports"))


def group_duplicate_content(spark: SparkSession, root: str) -> DataFrame:
    """Content hashes seen on two or more reports, with every report id and source kept."""
    return E.group_duplicate_content(read_table(spark, root, "event_reports"))


def source_discovery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: reports sent, usable reports, events discovered first and late arrivals."""
    return E.source_discovery_stats(read_table(spark, root, "event_reports"))


def watchlist_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Events whose subjects include a code listed on a watchlist, per watchlist."""
    t = Tables(spark, root)
    return E.watchlist_event_feed(t.event_reports, watchlist_codes(t.watchlist_lines))


def holding_event_exposure(spark: SparkSession, root: str, as_of: date = DEFAULT_EXPOSURE_AS_OF) -> DataFrame:
    """Per open position: events on its code in the 30 days ending at ``as_of`` and the latest time."""
    t = Tables(spark, root)
    return E.holding_event_exposure(open_positions(t.broker_positions), t.event_reports, as_of)


def event_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Move of each event subject on its first bar on or after the event's local day."""
    t = Tables(spark, root)
    store = ingest_bars(t.daily_bars, t.bar_replies)
    return E.event_price_reaction(t.event_reports, canonical_bars(store))


def latest_analyses(spark: SparkSession, root: str) -> DataFrame:
    """The newest model analysis per report, thesis, model and prompt."""
    return A.latest_analyses(read_table(spark, root, "model_outputs"))


def thesis_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Per thesis: current thesis analyses by direction, worst severity, invalidation and last time."""
    t = Tables(spark, root)
    return A.thesis_impacts(t.theses, t.model_outputs)


def alert_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per type and channel from each key's current state: totals, pending, failed, oldest open."""
    return A.alert_backlog(read_table(spark, root, "alert_log"))


def run_event_instruments(spark: SparkSession, reports: DataFrame, identifiers: DataFrame, target: str) -> dict[str, str]:
    """Write each event's instruments by role, and all its subjects with how their code resolved."""
    paths = {n: f"{target}/{n}" for n in ("subjects", "event_instruments")}
    E.event_instruments(E.usable_reports(reports), identifiers).write.parquet(paths["subjects"])
    (spark.read.parquet(paths["subjects"]).filter(F.col("status") == "resolved")
     .select("fingerprint", "instrument_uid", "role").distinct().write.parquet(paths["event_instruments"]))
    return paths


def canonical_event_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The instrument each event subject's code named on the event's day, or why there is none."""
    t = Tables(spark, root)
    paths = run_event_instruments(spark, t.event_reports, t.instrument_identifiers, fresh_folder(spark, "event-instruments"))
    return spark.read.parquet(paths["subjects"])


def event_study(spark: SparkSession, root: str, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Mean abnormal price move after each type of event over several horizons, in bars."""
    t = Tables(spark, root)
    bars = canonical_bars(ingest_bars(t.daily_bars, t.bar_replies))
    # The study uses the closes several times; written once, the ingest behind them runs once.
    closes = bars.select("ts_code", "trade_date", "trade_date_raw", "close").checkpoint()
    return studies.event_study(t.event_reports, closes, horizons)


def pending_important_events(spark: SparkSession, root: str, min_importance: int = 4) -> DataFrame:
    """Important events that nobody has been alerted to yet."""
    t = Tables(spark, root)
    return A.pending_important_events(t.event_reports, t.model_outputs, t.alert_log, min_importance)
