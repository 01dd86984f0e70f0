"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["daily_bars", "fetch_log", "stock_listings", "trade_calendar", "bar_replies", "event_reports",
          "model_outputs", "theses", "broker_positions", "watchlist_lines", "alert_log", "screen_metrics",
          "factor_replies", "instrument_identifiers", "data_gaps", "positions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    order = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in order) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple], rel_tol: float = 1e-6) -> str | None:
    """None when equal as multisets (floats within ``rel_tol``), else a short description."""
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if len(sa) != len(sb):
        only_a = [r for r in sa if r not in sb][:3]
        only_b = [r for r in sb if r not in sa][:3]
        return f"row count {len(sa)} != {len(sb)}; spark-only {only_a}; sql-only {only_b}"
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return f"width {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                    return f"value {ra} vs {rb}"
            elif x != y:
                return f"value {ra} vs {rb}"
    return None
