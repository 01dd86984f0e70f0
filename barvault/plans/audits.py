"""Contract audits over the stored tables, and the admission of model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import contracts as C
from barvault.operators.quarantine import quarantine_report as report_quarantine
from barvault.session import fresh_folder
from barvault.sources.tables import Tables


def audit_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored JSON text that does not parse (or is not a list where a list is required)."""
    t = Tables(spark, root)
    outputs = C.audit_json(t.model_outputs, "model_outputs", "output_id",
                           {"raw_output": False, "bullish_points": True, "bearish_points": True})
    theses = C.audit_json(t.theses, "theses", "thesis_id", {"key_metrics": True})
    return outputs.unionByName(theses)


def audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row-rule violations of model outputs and theses."""
    t = Tables(spark, root)
    return (C.audit_rows(t.model_outputs, C.model_output_contract())
            .unionByName(C.audit_rows(t.theses, C.thesis_contract())))


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one row, including after date normalisation."""
    t = Tables(spark, root)
    mo = t.model_outputs
    return C.audit_unique([
        C.UniqueKey("bars_key", t.daily_bars, C.bar_key_columns()),
        C.UniqueKey("listing_code", t.stock_listings, [F.col("ts_code")]),
        C.UniqueKey("analysis_version", mo, [F.col(c) for c in (
            "report_id", "thesis_id", "model_provider", "model_id", "prompt_version", "analysis_version")]),
        C.UniqueKey("analysis_uid", mo, [F.col("analysis_uid")]),
        C.UniqueKey("calendar_day", t.trade_calendar, [F.col("exchange"), F.col("cal_date")]),
    ])


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to reports and theses that do not exist, with the rows holding each."""
    t = Tables(spark, root)
    reports, theses = t.event_reports, t.theses
    return C.audit_foreign_keys([
        C.Reference("model_outputs.report_id", t.model_outputs, "report_id", reports, "report_id"),
        C.Reference("model_outputs.thesis_id", t.model_outputs, "thesis_id", theses, "thesis_id"),
        C.Reference("alert_log.report_id", t.alert_log, "report_id", reports, "report_id"),
        C.Reference("alert_log.thesis_id", t.alert_log, "thesis_id", theses, "thesis_id"),
    ])


def audit_uid_format(spark: SparkSession, root: str) -> DataFrame:
    """Stored UIDs that are not lower-case 8-4-4-4-12 hex, with the rows holding each."""
    t = Tables(spark, root)
    return C.audit_uid_format([
        ("model_outputs.analysis_uid", t.model_outputs, "analysis_uid"),
        ("alert_log.alert_uid", t.alert_log, "alert_uid"),
        ("event_reports.artifact_uid", t.event_reports, "artifact_uid"),
    ])


def admit_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Model outputs admitted in id order into an empty store: accepted or the first reason."""
    t = Tables(spark, root)
    return C.admit_outputs(t.model_outputs, t.event_reports, t.theses)


def audit_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Private column names and credential-like values in the tables meant for export."""
    t = Tables(spark, root)
    return C.audit_privacy({
        "event_reports": t.event_reports, "model_outputs": t.model_outputs, "theses": t.theses,
        "broker_positions": t.broker_positions, "watchlist_lines": t.watchlist_lines, "alert_log": t.alert_log,
    })


def audit_uid_refs(spark: SparkSession, root: str) -> DataFrame:
    """Instrument references of the stored positions that the public identifiers don't hold."""
    t = Tables(spark, root)
    return C.audit_uid_refs(t.positions, "instrument_uid", t.instrument_identifiers, "instrument_uid")


def run_quarantine_report(spark: SparkSession, root: str, target: str) -> str:
    """Write every rejected input row below ``target``, one folder per table, for operators to read."""
    t = Tables(spark, root)
    path = f"{target}/quarantine"
    report = report_quarantine({n: getattr(t, n) for n in ("bar_replies", "factor_replies")}, t.event_reports, t.broker_positions, t.stock_listings)
    report.write.partitionBy("table_name").parquet(path)
    return path


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of provider replies, event reports, broker exports and listings."""
    return spark.read.parquet(run_quarantine_report(spark, root, fresh_folder(spark, "rejects"))).select("table_name", "row_key", "reason")
