"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (instead of trusting whatever a file says)
keeps every job's output types stable and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _B, _DATE = T.TimestampType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BAR_MEASURES = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]

DAILY_BARS = _schema(("ts_code", _S), ("trade_date", _S), *[(m, _D) for m in BAR_MEASURES])

FETCH_LOG = _schema(("trade_date", _S), ("fetched_at", _S), ("rows", _L), ("note", _S))

STOCK_LISTINGS = _schema(("ts_code", _S), ("name", _S), ("list_date", _S))

TRADE_CALENDAR = _schema(("cal_date", _S), ("exchange", _S), ("is_open", _I), ("pretrade_date", _S))

REPLY_DATA = T.StructType([
    T.StructField("fields", T.ArrayType(_S), True),
    T.StructField("items", T.ArrayType(T.ArrayType(_S)), True),
])

BAR_REPLIES = _schema(("reply_id", _L), ("api_name", _S), ("params", _S), ("received_at", _TS),
                      ("code", _I), ("msg", _S), ("data", REPLY_DATA))

EVENT_REPORTS = _schema(
    ("report_id", _L), ("source_code", _S), ("evidence_type", _S), ("native_id", _S), ("url", _S),
    ("artifact_uid", _S), ("content_hash", _S), ("event_type", _S), ("event_time", _S),
    ("event_timezone", _S), ("ts_code", _S), ("subject_role", _S), ("related_codes", T.ArrayType(_S)),
    ("title", _S), ("summary", _S), ("published_at", _TS), ("detected_at", _TS))

MODEL_OUTPUTS = _schema(
    ("output_id", _L), ("analysis_uid", _S), ("kind", _S), ("report_id", _L), ("thesis_id", _L),
    ("model_provider", _S), ("model_id", _S), ("prompt_version", _S), ("analysis_version", _S),
    ("importance_score", _I), ("impact_direction", _S), ("impact_severity", _I),
    ("invalidate_triggered", _B), ("summary", _S), ("bullish_points", _S), ("bearish_points", _S),
    ("recommended_attention", _S), ("raw_output", _S), ("created_at", _TS))

THESES = _schema(
    ("thesis_id", _L), ("ts_code", _S), ("title", _S), ("status", _S), ("base_case", _S),
    ("bull_case", _S), ("bear_case", _S), ("invalidate_conditions", _S), ("key_metrics", _S),
    ("key_catalysts", _S), ("key_risks", _S), ("created_at", _TS), ("updated_at", _TS))

BROKER_POSITIONS = _schema(
    ("account_name", _S), ("broker", _S), ("account_type", _S), ("base_currency", _S), ("ts_code", _S),
    ("quantity", _D), ("avg_cost", _D), ("currency_code", _S), ("as_of_date", _S), ("status", _S),
    ("source", _S), ("received_at", _TS))

WATCHLIST_LINES = _schema(("watchlist_name", _S), ("line_no", _I), ("line", _S))

ALERT_LOG = _schema(
    ("alert_key", _S), ("alert_uid", _S), ("alert_type", _S), ("channel", _S), ("report_id", _L),
    ("thesis_id", _L), ("status", _S), ("created_at", _TS), ("updated_at", _TS), ("delivered_at", _TS))

SCREEN_METRICS = _schema(
    ("as_of_date", _DATE), ("ticker", _S), ("name", _S), ("sector", _S), ("price", _D),
    ("market_cap_yi", _D), ("ttm_yield", _D), ("payout_ratio", _D), ("consecutive_years", _I),
    ("dividend_cut_5y", _B), ("pe", _D), ("pb", _D), ("roe", _D), ("debt_to_equity", _D),
    ("is_financial", _B), ("coverage_ratio", _D), ("coverage_year", _I), ("fcf_positive_years", _I),
    ("fcf_window", _I))

INSTRUMENT_IDENTIFIERS = _schema(
    ("identifier_id", _L), ("instrument_uid", _S), ("provider", _S), ("identifier_type", _S), ("identifier", _S),
    ("valid_from", _DATE), ("valid_to", _DATE), ("is_primary", _B), ("created_at", _TS), ("entity_uid", _S),
    ("instrument_status", _S), ("listing_date", _DATE), ("delisting_date", _DATE))

DATA_GAPS = _schema(
    ("gap_id", _L), ("ts_code", _S), ("gap_date", _DATE), ("status", _S), ("resolution", _S), ("notes", _S),
    ("created_at", _TS), ("updated_at", _TS))

POSITIONS = _schema(
    ("position_id", _L), ("account_name", _S), ("instrument_uid", _S), ("quantity", _D), ("avg_cost", _D),
    ("currency_code", _S), ("as_of_date", _DATE), ("source", _S), ("status", _S), ("created_at", _TS), ("updated_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "daily_bars": DAILY_BARS,
    "fetch_log": FETCH_LOG,
    "stock_listings": STOCK_LISTINGS,
    "trade_calendar": TRADE_CALENDAR,
    "bar_replies": BAR_REPLIES,
    "event_reports": EVENT_REPORTS,
    "model_outputs": MODEL_OUTPUTS,
    "theses": THESES,
    "broker_positions": BROKER_POSITIONS,
    "watchlist_lines": WATCHLIST_LINES,
    "alert_log": ALERT_LOG,
    "screen_metrics": SCREEN_METRICS,
    "factor_replies": BAR_REPLIES,
    "instrument_identifiers": INSTRUMENT_IDENTIFIERS,
    "data_gaps": DATA_GAPS,
    "positions": POSITIONS,
}

# Columns that may leave the private layer; anything not declared here stays inside.
PUBLIC_COLUMNS: dict[str, list[str]] = {
    **{name: SCHEMAS[name].names for name in (
        "daily_bars", "fetch_log", "stock_listings", "trade_calendar", "bar_replies", "event_reports", "screen_metrics")},
    "model_outputs": ["output_id", "analysis_uid", "kind", "report_id", "model_provider", "model_id", "prompt_version",
                      "analysis_version", "importance_score", "summary", "created_at"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
