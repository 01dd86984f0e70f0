"""Dividend-screener jobs and dashboard views.

``run_screener_refresh`` screens and scores every ticker on every date (or
one date), writes the latest date's dashboard document (criteria, weights,
counts, scored stocks, near misses, errors) and appends each date's passed
stocks to the score history. Thresholds and weights are parameters.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import screener as S
from barvault.session import fresh_folder
from barvault.sources.stores import append_missing
from barvault.sources.tables import SCREEN_METRICS, read_table, table_path


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "screen_metrics")


def run_screener_refresh(spark: SparkSession, metrics_path: str, target: str, as_of: date | None = None,
                         criteria: S.Criteria = S.Criteria(), weights: S.Weights = S.Weights()) -> dict[str, str]:
    """Screen one date (``as_of``) or all dates and add summary and history below ``target``.

    Dates already there stay as they are. The document of the run's latest date gets a folder of its own.
    """
    metrics = spark.read.schema(SCREEN_METRICS).parquet(metrics_path)
    if as_of is not None:
        metrics = metrics.filter(F.col("as_of_date") == F.lit(as_of))
    screened = S.screen_stocks(metrics, criteria)
    scored = S.score_stocks(screened, weights)
    paths = {"summary": f"{target}/summary", "history": f"{target}/history", "document": f"{target}/document-{uuid.uuid4().hex[:12]}"}
    append_missing(spark, S.per_date_summary(screened, scored), paths["summary"], ["as_of_date"])
    # History: each date's passed stocks in document order, appended per date.
    history = scored.select("as_of_date", "ticker", "name", "sector", "score", "ttm_yield")
    append_missing(spark, history, paths["history"], ["as_of_date"], ("as_of_date",))
    latest = S.latest_date_rows(screened)
    latest_scored = S.score_stocks(latest, weights)
    doc = latest.agg(F.max("as_of_date").alias("date"), F.count(F.lit(1)).alias("universe_size")).select(
        F.col("date").cast("string").alias("date"),
        F.lit(json.dumps(S.criteria_dict(criteria))).alias("criteria"),
        F.lit(json.dumps(S.weights_dict(weights))).alias("weights"), "universe_size",
        latest_scored.select(F.count(F.lit(1))).scalar().alias("passed"),
        latest_scored.orderBy(*S.document_order()).select(F.collect_list(F.struct(
            "ticker", "name", "sector", "tier", "tier_emoji", "flags", "score", "score_yield", "score_consistency",
            "score_coverage", "score_quality", "score_valuation", "ttm_yield", "payout_ratio", "consecutive_years",
            "coverage_ratio", "roe", "pe", "market_cap_yi"))).scalar().alias("stocks"),
        latest.filter(F.col("outcome") == "near_miss").orderBy("ticker").select(F.collect_list(F.struct(
            "ticker", "name", "sector", "ttm_yield", "consecutive_years", "payout_ratio", "reasons"))).scalar()
        .alias("near_miss"),
        latest.filter(F.col("outcome") == "error").orderBy("ticker").select(F.collect_list(F.struct(
            "ticker", F.element_at("reasons", 1).alias("reason")))).scalar().alias("errors"))
    doc.coalesce(1).write.mode("errorifexists").json(paths["document"])
    return paths


def screener_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh over every date and return the written per-date summary."""
    paths = run_screener_refresh(spark, table_path(root, "screen_metrics"), fresh_folder(spark, "screener"))
    return spark.read.parquet(paths["summary"]).select(
        "as_of_date", "universe_size", "passed", "near_miss", "errors", "top_ticker", "top_score", "mean_yield")


def screen_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and reasons of the two-stage dividend screen for every metrics row."""
    return S.screen_stocks(_metrics(spark, root)).select(
        "as_of_date", "ticker", "name", "sector", "outcome", "reasons")


def score_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Sub-scores, weighted score, tier and flags of every passed stock."""
    return S.score_stocks(S.screen_stocks(_metrics(spark, root))).select(*S.SCORE_OUTPUT)


def screen_summary(spark: SparkSession, root: str) -> DataFrame:
    """Header cards of the latest screening date."""
    return S.screen_summary(_metrics(spark, root))


def sector_facets(spark: SparkSession, root: str) -> DataFrame:
    """Sectors of the latest scored stocks in order of first appearance."""
    return S.sector_facets(S.latest_scored(_metrics(spark, root)))


def search_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Latest scored stocks filtered by sector, tier and a literal text search."""
    return S.search_stocks(S.latest_scored(_metrics(spark, root)))


def sort_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Latest scored stocks sorted by a chosen column with missing values last."""
    return S.sort_stocks(S.latest_scored(_metrics(spark, root)))


def top_scores(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen best-scored stocks of the latest date."""
    return S.top_scores(S.latest_scored(_metrics(spark, root)))


def near_misses(spark: SparkSession, root: str) -> DataFrame:
    """The first thirty near misses of the latest date with their reasons joined."""
    return S.near_misses(S.screen_stocks(S.latest_date_rows(_metrics(spark, root))))


def yield_coverage_points(spark: SparkSession, root: str) -> DataFrame:
    """Bubble-chart points (yield, coverage or payout, size) of the latest scored stocks."""
    return S.yield_coverage_points(S.latest_scored(_metrics(spark, root)))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Score of the latest date's top eight stocks on every screening date."""
    return S.score_history(_metrics(spark, root))


def score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Score and tier on the latest date against the previous screening date."""
    return S.score_changes(_metrics(spark, root))
