"""Dividend screen and scores on hand-built metric rows, including golden rows with known scores."""

from __future__ import annotations

import datetime as dt

import pytest

from barvault.operators import screener as S
from barvault.sources.tables import SCREEN_METRICS

DAY = dt.date(2026, 8, 20)


def _f(v):
    return None if v is None else float(v)


# Made-up metric rows (tickers and names are placeholders).
def metric(ticker, financial, yld, years, payout, coverage, roe, pe, cap=500.0, fcf=5, sector="银行", cut=False):
    return (DAY, ticker, f"name {ticker}", sector, 10.0, _f(cap), _f(yld), _f(payout), years, cut, _f(pe), 1.0,
            _f(roe), 0.5, financial, _f(coverage), 2025, fcf, 5)


# Golden rows: inputs with their known sub-scores and total, to be matched within 0.1.
GOLDEN = [
    (metric("2318.HK", True, 5.64, 22, 0.355, None, 11.28, 6.41), (72.8, 100, 100, 62.8, 100), 88.1),
    (metric("0270.HK", False, 5.59, 23, 0.475, 3.19, None, 11.66), (71.8, 100, 100, 50, 91.7), 85.7),
    (metric("0762.HK", False, 8.16, 9, 0.801, 1.67, 4.24, 9.49), (100, 50, 78, 0, 100), 72.0),
    (metric("0823.HK", False, 6.45, 20, 0.423, 1.35, -4.98, None), (89.1, 100, 56.7, 0, 50), 70.9),
    (metric("0023.HK", True, 3.54, 27, 0.636, None, 3.34, 14.22), (30.9, 100, 94.3, 0, 78.9), 65.7),
    (metric("1898.HK", False, 3.85, 10, 0.389, 1.42, 10.68, 8.83), (37, 58.3, 61.3, 56.8, 100), 56.7),
]


def test_golden_scores(spark):
    df = spark.createDataFrame([g[0] for g in GOLDEN], SCREEN_METRICS)
    scored = {r["ticker"]: r for r in S.score_stocks(S.screen_stocks(df)).collect()}
    for row, parts, total in GOLDEN:
        got = scored[row[1]]
        subs = (got["score_yield"], got["score_consistency"], got["score_coverage"], got["score_quality"],
                got["score_valuation"])
        assert all(abs(a - b) <= 0.1 for a, b in zip(subs, parts)), (row[1], subs)
        assert abs(got["score"] - total) <= 0.1, (row[1], got["score"])
    assert scored["2318.HK"]["tier"] == "优秀" and scored["1898.HK"]["tier"] == "观察"


@pytest.mark.parametrize("row,outcome,reasons", [
    (metric("A", False, None, 10, 0.5, 1.2, 10, 10), "near_miss", ["股息率不足"]),
    (metric("B", False, 12.5, 10, 0.95, 1.2, 10, 10), "near_miss", ["股息率过高", "派息过高"]),
    (metric("C", False, 5.0, 4, 0.5, 1.2, 10, 10, cap=50.0), "near_miss", ["连续派息年数不足", "市值不足"]),
    (metric("D", False, 5.0, 10, 0.5, None, 10, 10, fcf=1), "near_miss", ["FCF为正年数不足", "现金流覆盖不足"]),
    (metric("E", True, 5.0, 10, 0.5, None, 10, 10, fcf=1), "passed", []),
    (metric("F", False, 3.5, 5, 0.1, 1.0, 10, 10, cap=100.0, fcf=2), "passed", []),
    (metric("G", False, 5.0, 10, 0.5, 1.2, 10, 10, cap=None), "error", ["info缺失"]),
    (metric("H", None, 5.0, 10, 0.5, 0.9, 10, 10), "near_miss", ["现金流覆盖不足"]),
])
def test_two_stage_screen(spark, row, outcome, reasons):
    got = S.screen_stocks(spark.createDataFrame([row], SCREEN_METRICS)).first()
    assert (got["outcome"], list(got["reasons"])) == (outcome, reasons)


def test_top_scores_is_document_order(spark):
    rows = [metric(f"{i:04d}.HK", False, 5.0 + (i % 3), 10, 0.5, 1.5, 10, 10) for i in range(20)]
    scored = S.score_stocks(S.screen_stocks(spark.createDataFrame(rows, SCREEN_METRICS)))
    top = [(r["rank"], r["ticker"]) for r in S.top_scores(scored).collect()]
    expected = sorted(((r["score"], r["ticker"]) for r in scored.collect()), key=lambda x: (-x[0], x[1]))[:15]
    assert [t for _, t in sorted(top)] == [t for _, t in expected]


def test_names_sort_by_chinese_collation_with_nulls_last(spark):
    names = ["中国平安", "招商银行", "阿里巴巴", "比亚迪", None]
    rows = [metric(f"{i:04d}.HK", False, 5.0, 10, 0.5, 1.5, 10, 10) for i in range(len(names))]
    rows = [(*r[:2], n, *r[3:]) for r, n in zip(rows, names)]
    scored = S.score_stocks(S.screen_stocks(spark.createDataFrame(rows, SCREEN_METRICS)))
    asc = [r["sort_text"] for r in S.sort_stocks(scored, "name", descending=False).orderBy("rank").collect()]
    desc = [r["sort_text"] for r in S.sort_stocks(scored, "name", descending=True).orderBy("rank").collect()]
    assert asc == ["阿里巴巴", "比亚迪", "招商银行", "中国平安", None]
    assert desc == ["中国平安", "招商银行", "比亚迪", "阿里巴巴", None]
