"""Model analyses, thesis impacts and the alert backlog.

Analyses are append-only versions whose version text is not ordered, so the
current one is picked by ``created_at`` (then ``output_id``). Picks are ``max``
over an ordering struct and pre-aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.operators.events import event_facts, usable_reports

ANALYSIS_GROUP = ["report_id", "thesis_id", "model_provider", "model_id", "prompt_version"]
DIRECTIONS = ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"]
# Delivery states in the order a tie on update time is broken (later wins).
ALERT_STATUS_ORDER = ["PENDING", "FAILED", "SENT", "ACKED", "DISMISSED"]


def current_analyses(outputs: DataFrame, *fields: str) -> DataFrame:
    """The newest output per report, thesis, model and prompt, with the named fields."""
    picked = outputs.groupBy(*ANALYSIS_GROUP).agg(
        F.max(F.struct("created_at", "output_id", *fields)).alias("v"))
    return picked.select(*ANALYSIS_GROUP, "v.created_at", "v.output_id", *[f"v.{f}" for f in fields])


def latest_analyses(outputs: DataFrame) -> DataFrame:
    return current_analyses(outputs, "analysis_version", "importance_score").select(
        *ANALYSIS_GROUP, "output_id", "analysis_version", "importance_score", "created_at")


def thesis_impacts(theses: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per thesis: current thesis analyses by direction, worst severity, any invalidation."""
    current = current_analyses(outputs, "kind", "impact_direction", "impact_severity", "invalidate_triggered").filter(F.col("kind") == "THESIS")
    per = current.groupBy("thesis_id").agg(
        F.count(F.lit(1)).alias("analyses"),
        *[F.count_if(F.col("impact_direction") == d).alias(d.lower()) for d in DIRECTIONS],
        F.max("impact_severity").alias("max_severity"),
        F.bool_or(F.coalesce(F.col("invalidate_triggered"), F.lit(False))).alias("invalidated"),
        F.max("created_at").alias("last_analysis_at"))
    counts = ["analyses"] + [d.lower() for d in DIRECTIONS]
    return (theses.select("thesis_id", "ts_code", "status").join(per, "thesis_id", "left")
            .select("thesis_id", "ts_code", "status",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.col("max_severity").cast("int"),
                    F.coalesce("invalidated", F.lit(False)).alias("invalidated"), "last_analysis_at"))


def current_alerts(alerts: DataFrame) -> DataFrame:
    """One current state per alert key: latest update, ties to the later delivery state."""
    rank = F.array_position(F.array(*[F.lit(s) for s in ALERT_STATUS_ORDER]), F.col("status"))
    picked = alerts.groupBy("alert_key").agg(F.max(F.struct(
        F.col("updated_at"), rank.alias("rank"), "status", "alert_type", "channel", "created_at",
        "alert_uid", "report_id", "thesis_id", "delivered_at")).alias("v"))
    return picked.select("alert_key", "v.*").drop("rank")


def alert_backlog(alerts: DataFrame) -> DataFrame:
    """Per alert type and channel: alerts, pending, failed and the oldest open creation time."""
    cur = current_alerts(alerts)
    is_open = F.col("status").isin("PENDING", "FAILED")
    return cur.groupBy("alert_type", "channel").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_if(F.col("status") == "PENDING").cast("long").alias("pending"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failed"),
        F.min(F.when(is_open, F.col("created_at"))).alias("oldest_open_created_at"))


def pending_important_events(reports: DataFrame, outputs: DataFrame, alerts: DataFrame, min_importance: int = 4) -> DataFrame:
    """Events of at least ``min_importance`` that no alert has been delivered for.

    An event is as important as the highest score from 1 to 5 that a current general
    analysis gives one of its reports. It is handled once any of its alerts is sent,
    acknowledged or dismissed; alerts that wait or failed are counted.
    """
    of_event = usable_reports(reports).select("report_id", "fingerprint")
    score = F.col("importance_score")
    scores = (current_analyses(outputs, "kind", "importance_score").filter((F.col("kind") == "GENERIC") & score.between(1, 5))
              .groupBy("report_id").agg(F.max(score).alias("importance")))
    important = (of_event.join(scores, "report_id").groupBy("fingerprint").agg(F.max("importance").alias("importance"))
                 .filter(F.col("importance") >= min_importance))
    status = F.col("status")
    alerted = (current_alerts(alerts).select("report_id", "status").join(of_event, "report_id").groupBy("fingerprint").agg(
        F.count_if(status.isin("SENT", "ACKED", "DISMISSED")).alias("handled"), F.count_if(status == "PENDING").alias("pending"),
        F.count_if(status == "FAILED").alias("failed")))
    return (event_facts(reports).join(important, "fingerprint").join(alerted, "fingerprint", "left").filter(F.coalesce("handled", F.lit(0)) == 0)
            .select("fingerprint", "event_type", "event_time", "first_detected_at", "importance",
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending"), F.coalesce("failed", F.lit(0)).cast("long").alias("failed")))
