"""Corporate-event reports merged into events, evidence and subjects.

A report is usable unless its event time is present but cannot be resolved
with its zone. The facts of a report are its normalised type, its UTC event
time and its sorted subject codes; the SHA-256 of those facts is the event
fingerprint, so the same event reported by many sources becomes one event.

Per-event picks (the first report) use ``min`` over an ordering struct, which
Spark aggregates partially on every partition. A market-wide event reported
thousands of times therefore never has to sit in a single task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.functions.dates import strip_space
from barvault.functions.instants import local_date, utc_text, with_instant
from barvault.functions.urls import normalize_url
from barvault.operators.identities import resolve_instruments

EVENT_COLUMNS = ["fingerprint", "event_type", "event_time", "subjects", "discovered_by_source", "title",
                 "summary", "first_detected_at", "report_count", "source_count"]


def _clean_upper(c: Column) -> Column:
    v = F.upper(strip_space(c))
    return F.when(v != "", v)


def with_facts(reports: DataFrame) -> DataFrame:
    """Reports with their usable flag, quarantine reason, normalised facts and fingerprint.

    The instant is parsed once per row (``with_instant`` stages the stripped
    text and its shape check), and each later column reads the staged ones.
    """
    codes = F.concat(F.array(F.col("ts_code")), F.coalesce(F.col("related_codes"), F.array().cast("array<string>")))
    subjects = F.array_sort(F.array_distinct(F.filter(F.transform(codes, _clean_upper), lambda c: c.isNotNull())))
    staged = with_instant(reports, "event_time", F.col("event_timezone"), "__utc", "__err")
    return (staged
            .withColumn("quarantine_reason", F.when(F.col("event_time").isNotNull(), F.col("__err")))
            .withColumn("usable", F.col("quarantine_reason").isNull())
            .withColumn("n_event_type", F.upper(strip_space(F.col("event_type"))))
            .withColumn("n_event_time", F.when(F.col("event_time").isNotNull(), F.col("__utc")))
            .withColumn("n_subjects", subjects)
            .withColumn("fingerprint", F.sha2(F.concat_ws(
                "|", F.coalesce(F.col("n_event_type"), F.lit("")),
                F.coalesce(utc_text(F.col("n_event_time")), F.lit("")),
                F.array_join(F.col("n_subjects"), ",")), 256))
            .drop("__utc", "__err"))


def usable_reports(reports: DataFrame) -> DataFrame:
    return with_facts(reports).filter("usable")


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Reports whose event time cannot be resolved, with the reason."""
    return (with_facts(reports).filter(~F.col("usable"))
            .select("report_id", "source_code", "event_time", "event_timezone", "quarantine_reason"))


def _first_reports(usable: DataFrame, texts: list[str], *also: Column) -> DataFrame:
    first = F.min(F.struct("detected_at", "report_id", "source_code", *texts, "n_event_type", "n_event_time", "n_subjects")).alias("first")
    return usable.groupBy("fingerprint").agg(first, *also)


def _event_facts() -> list[Column]:
    return [F.col(f"first.{source}").alias(name) for source, name in (
        ("n_event_type", "event_type"), ("n_event_time", "event_time"), ("n_subjects", "subjects"), ("source_code", "discovered_by_source"),
        ("detected_at", "first_detected_at"))]


def event_facts(reports: DataFrame, *texts: str) -> DataFrame:
    """One row per event with its facts and first source, and only the named texts of its first report.

    Jobs that show no texts read none: titles and summaries are most of a report.
    """
    return _first_reports(usable_reports(reports), list(texts)).select("fingerprint", *_event_facts(), *[f"first.{t}" for t in texts])


def events_from_usable(usable: DataFrame) -> DataFrame:
    """One event per fingerprint; the earliest detected report (then smallest id) is its first."""
    counts = F.count(F.lit(1)).alias("report_count"), F.count_distinct("source_code").alias("source_count")
    return _events(_first_reports(usable, ["title", "summary"], *counts))


def _events(firsts: DataFrame, *also: str) -> DataFrame:
    return firsts.select("fingerprint", *_event_facts(), "first.title", "first.summary", "report_count", "source_count",
                         F.col("first.report_id").alias("first_report_id"), *also)


def event_parts(usable: DataFrame) -> DataFrame:
    """What some reports tell of each event, by source: their first report, their number and a new event id."""
    first = F.min(F.struct("detected_at", "report_id", "source_code", "title", "summary", "n_event_type", "n_event_time", "n_subjects"))
    return (usable.groupBy("fingerprint", "source_code").agg(first.alias("first"), F.count(F.lit(1)).alias("report_count"))
            .withColumn("event_uid", F.expr("uuid()")))


def events_from_parts(parts: DataFrame) -> DataFrame:
    """Events of all parts together; each keeps the id that its first ``batch`` gave it."""
    return _events(parts.groupBy("fingerprint").agg(
        F.min("first").alias("first"), F.sum("report_count").alias("report_count"), F.count_distinct("source_code").alias("source_count"),
        F.min(F.struct("batch", "event_uid"))["event_uid"].alias("event_uid")), "event_uid")


def event_ingest(reports: DataFrame) -> DataFrame:
    return events_from_usable(usable_reports(reports)).select(*EVENT_COLUMNS)


def evidence_key(native_id: Column, nurl: Column, artifact_uid: Column, content_hash: Column) -> Column:
    """struct(key, kind): native id, else normalised URL, else artifact, else content hash."""
    native = F.trim(native_id)
    art = F.lower(artifact_uid)

    def kind(v: Column, k: str):
        return F.struct(v.alias("key"), F.lit(k).alias("kind"))

    return (F.when(native != "", kind(native, "native"))
            .when(nurl != "", kind(nurl, "url"))
            .when(art != "", kind(art, "artifact"))
            .otherwise(kind(content_hash, "content")))


def dedupe_evidence(reports: DataFrame) -> DataFrame:
    """One evidence row per (event, source, evidence key); exactly one primary per event."""
    return evidence_from_usable(usable_reports(reports))


def evidence_from_usable(usable: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Evidence of usable reports; stored ``events`` of the same reports save finding each event's first report again."""
    return _evidence(evidence_parts(usable), events)


def evidence_parts(usable: DataFrame) -> DataFrame:
    """The first report and the number of copies of each (event, source, evidence key)."""
    usable = (usable.withColumn("__nurl", normalize_url(F.col("url")))
              .withColumn("ek", evidence_key(F.col("native_id"), F.col("__nurl"), F.col("artifact_uid"),
                                             F.col("content_hash"))))
    return usable.groupBy("fingerprint", "source_code", F.col("ek.key").alias("evidence_key")).agg(
        F.min(F.struct("detected_at", "report_id", "evidence_type", "content_hash",
                       F.col("ek.kind").alias("key_kind"))).alias("kept"),
        F.count(F.lit(1)).alias("copies"))


def evidence_from_parts(parts: DataFrame) -> DataFrame:
    return _evidence(parts.groupBy("fingerprint", "source_code", "evidence_key").agg(
        F.min("kept").alias("kept"), F.sum("copies").alias("copies")))


def _evidence(grouped: DataFrame, events: DataFrame | None = None) -> DataFrame:
    if events is None:
        firsts = (grouped.groupBy("fingerprint")
                  .agg(F.min(F.struct(F.col("kept.detected_at"), F.col("kept.report_id"))).alias("f"))
                  .select("fingerprint", F.col("f.report_id").alias("first_report_id")))
    else:
        # Events grow with the reports, but their compressed files look small enough to broadcast.
        firsts = events.select("fingerprint", "first_report_id").hint("merge")
    return (grouped.join(firsts, "fingerprint", "inner")
            .select("fingerprint", "source_code", "evidence_key", F.col("kept.key_kind").alias("key_kind"),
                    F.col("kept.report_id").alias("report_id"), F.col("kept.evidence_type").alias("evidence_type"),
                    F.col("kept.content_hash").alias("content_hash"), F.col("kept.detected_at").alias("detected_at"),
                    F.col("copies").cast("long"),
                    (F.col("kept.report_id") == F.col("first_report_id")).alias("is_primary")))


def subject_links(usable: DataFrame, *also: str) -> DataFrame:
    """One row per usable report and distinct (code, role) it states, with the ``also`` columns of the report."""
    role = F.coalesce(F.upper(strip_space(F.col("subject_role"))), F.lit("PRIMARY"))
    main = F.array(F.struct(_clean_upper(F.col("ts_code")).alias("ts_code"), role.alias("role")))
    related = F.transform(F.coalesce(F.col("related_codes"), F.array().cast("array<string>")),
                          lambda c: F.struct(_clean_upper(c).alias("ts_code"), F.lit("RELATED").alias("role")))
    links = F.array_distinct(F.filter(F.concat(main, related), lambda s: s["ts_code"].isNotNull()))
    return usable.select("fingerprint", "report_id", *also, F.inline(links))


def event_subjects(reports: DataFrame) -> DataFrame:
    """Each event's subject codes by role, with the number of reports stating each link."""
    return subjects_from_usable(usable_reports(reports))


def subjects_from_usable(usable: DataFrame) -> DataFrame:
    return (subject_links(usable)
            .groupBy("fingerprint", "ts_code", "role").agg(F.count(F.lit(1)).cast("long").alias("n_reports")))


def subjects_from_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("fingerprint", "ts_code", "role").agg(F.sum("n_reports").alias("n_reports"))


def event_instruments(usable: DataFrame, identifiers: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """The instrument that each subject code of an event named on the event's day in ``zone``.

    One row per event, code and role, with why a code has no instrument. The reports
    of one event share its time, so any of them gives the day.
    """
    subjects = (subject_links(usable, "n_event_time").select(
        "fingerprint", "ts_code", "role", local_date(F.col("n_event_time"), zone).alias("event_day")).distinct())
    return resolve_instruments(subjects, identifiers, "event_day").select(
        "fingerprint", "ts_code", "role", "event_day", "status", "instrument_uid")


def correct_subjects(subjects: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply subject corrections by deleting and reinserting each corrected event's links.

    ``corrections`` holds the complete new links (fingerprint, ts_code, role) of
    every corrected event; all stored links of those events are replaced, and
    events without a correction keep theirs.
    """
    fixed = corrections.select("fingerprint").distinct()
    kept = subjects.join(fixed, "fingerprint", "left_anti")
    new = corrections.groupBy("fingerprint", "ts_code", "role").agg(F.count(F.lit(1)).cast("long").alias("n_reports"))
    return kept.unionByName(new.select(*kept.columns))


def event_codes(reports: DataFrame) -> DataFrame:
    """Distinct (fingerprint, ts_code) pairs: each subject once per event, whatever its roles."""
    return codes_of_events(event_facts(reports))


def codes_of_events(events: DataFrame) -> DataFrame:
    """(fingerprint, ts_code) for every subject of every event, plus the event's columns.

    The subject codes are part of the fingerprint, so all reports of an event
    state the same codes; exploding the event's own ``subjects`` gives the
    distinct pairs without a second pass over the reports.
    """
    return events.select("*", F.explode("subjects").alias("ts_code"))


def group_duplicate_content(reports: DataFrame) -> DataFrame:
    """Content hashes held by two or more reports, keeping every report id and source."""
    return (reports.groupBy("content_hash").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sort_array(F.collect_list("report_id")).alias("report_ids"),
        F.sort_array(F.collect_set("source_code")).alias("sources"))
        .filter(F.col("n") >= 2)
        .withColumn("cross_source", F.size("sources") >= 2))


def source_discovery_stats(reports: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per source: reports sent, usable ones, events discovered first, and late arrivals."""
    facts = with_facts(reports)
    late = F.col("detected_at") > F.col("published_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    per_source = facts.groupBy("source_code").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"))
    firsts = (event_facts(reports).groupBy(F.col("discovered_by_source").alias("source_code"))
              .agg(F.count(F.lit(1)).alias("events_first")))
    return (per_source.join(firsts, "source_code", "left")
            .select("source_code", F.col("reports").cast("long"), F.col("usable").cast("long"),
                    F.coalesce("events_first", F.lit(0)).cast("long").alias("events_first"),
                    F.col("late").cast("long"),
                    (F.col("late") / F.col("reports")).alias("late_share")))


def watchlist_event_feed(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """Events concerning a code of each watchlist; ``codes`` has watchlist_name and ts_code."""
    wl = codes.select("watchlist_name", "ts_code").distinct()
    pairs = codes_of_events(event_facts(reports, "title"))
    return (pairs.join(wl, "ts_code", "inner")
            .select("watchlist_name", "fingerprint", "ts_code", "event_type", "event_time", "title"))


def recent_events_by_code(reports: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Per subject code: events whose UTC event date is in the ``days`` days ending at ``as_of``.

    Each event lists a code once, so the per-code count is a plain count that
    Spark pre-aggregates on every partition, even for the hot code.
    """
    start = as_of - timedelta(days=days - 1)
    events = (event_facts(reports).filter(F.col("event_time").isNotNull())
              .withColumn("d", local_date(F.col("event_time"), "UTC"))
              .filter((F.col("d") >= F.lit(start)) & (F.col("d") <= F.lit(as_of))))
    return (codes_of_events(events)
            .groupBy("ts_code").agg(F.count(F.lit(1)).alias("events"),
                                     F.max("event_time").alias("latest_event_time")))


def holding_event_exposure(open_positions: DataFrame, reports: DataFrame, as_of: date) -> DataFrame:
    """For each open position, the count and latest time of recent events on its code."""
    stats = recent_events_by_code(reports, as_of)
    return (open_positions.select("account_name", "ts_code", "quantity")
            .join(stats, "ts_code", "left")
            .select("account_name", "ts_code", "quantity",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"), "latest_event_time"))


def bars_with_prev_close(canonical: DataFrame) -> DataFrame:
    """Canonical bars (one per code and date) with the previous stored close and bar date."""
    w = Window.partitionBy("ts_code").orderBy("trade_date", "trade_date_raw")
    return canonical.select("ts_code", "trade_date", "close",
                            F.lag("close").over(w).alias("prev_close"),
                            F.lag("trade_date").over(w).alias("prev_bar_date"))


def event_days(reports: DataFrame, *facts: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each timed event's subject codes with its day in ``zone`` and the named facts."""
    events = event_facts(reports).filter(F.col("event_time").isNotNull()).withColumn("day", local_date(F.col("event_time"), zone))
    return codes_of_events(events).select("fingerprint", "ts_code", "day", *facts)


def on_first_bar(pairs: DataFrame, bars: DataFrame, columns: list[str]) -> DataFrame:
    """Each (ts_code, day) with ``columns`` of the code's first bar on or after that day; without such a bar no row.

    Each bar covers the days since its code's previous bar (``prev_bar_date``), so a day
    finds its bar with an equi-join on (code, day) instead of a range join. Days before
    a code's first bar are met by that bar.
    """
    covered = F.explode(F.sequence(F.coalesce(F.date_add("prev_bar_date", 1), F.col("trade_date")), F.col("trade_date")))
    picked = [*pairs.columns, F.col("trade_date").alias("bar_date"), *columns]
    on_day = pairs.join(bars.withColumn("day", covered), ["ts_code", "day"]).select(*picked)
    first = bars.filter(F.col("prev_bar_date").isNull())
    return on_day.unionByName(pairs.join(first, "ts_code").filter(F.col("day") < F.col("trade_date")).select(*picked))


def event_price_reaction(reports: DataFrame, canonical: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Move of each event subject on its first bar on or after the event's local day."""
    move = F.when(F.col("prev_close") != 0, (F.col("close") - F.col("prev_close")) / F.col("prev_close") * 100)
    return (on_first_bar(event_days(reports, zone=zone), bars_with_prev_close(canonical), ["close", "prev_close"])
            .select("fingerprint", "ts_code", "bar_date", "close", "prev_close", move.alias("pct_move")))
