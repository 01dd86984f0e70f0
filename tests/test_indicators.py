"""Technical indicators and block-wise smoothing against values computed one after another. Prices are made up."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from barvault.operators.indicators import INDICATORS, technical_indicators
from barvault.operators.smoothing import faded_sums
from barvault.plans import prices


def one_by_one(bars):
    """``bars``: (high, low, close) in date order; one list of indicators per bar."""
    closes = [b[2] for b in bars]
    changes = [b - a for a, b in zip(closes, closes[1:])]
    rates = [b / a - 1 for a, b in zip(closes, closes[1:])]
    reach = [max(h - l, abs(h - p), abs(l - p)) for (h, l, _), p in zip(bars[1:], closes)]

    def smoothed(values):
        out = [None] * 13
        for i in range(13, len(values)):
            out.append(sum(values[:14]) / 14 if i == 13 else (13 * out[-1] + values[i]) / 14)
        return out

    def ema(values, n):
        out = values[:1]
        for v in values[1:]:
            out.append(out[-1] + (v - out[-1]) * 2 / (n + 1))
        return out

    gain, loss, atr = (smoothed(v) for v in ([max(c, 0) for c in changes], [max(-c, 0) for c in changes], reach))
    macd = [a - b for a, b in zip(ema(closes, 12), ema(closes, 26))]
    signal = ema(macd, 9)
    out = []
    for i in range(len(bars)):
        g, l = (gain[i - 1], loss[i - 1]) if i >= 14 else (0, 0)
        out.append([statistics.fmean(closes[i - 19:i + 1]) if i >= 19 else None, statistics.stdev(rates[i - 20:i]) if i >= 20 else None,
                    100 * g / (g + l) if g + l else None, macd[i], signal[i], atr[i - 1] if i >= 14 else None])
    return out


def check(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        for name, want in zip(INDICATORS, expected[r.ts_code, r.trade_date]):
            assert r[name] == (None if want is None else pytest.approx(want, rel=1e-9, abs=1e-9)), (r, name, want)


def test_indicators_of_long_short_and_flat_series(spark):
    rng, bars = random.Random(1), []
    for code, n in (("LONG", 700), ("SHORT", 3), ("EDGE", 65), ("FLAT", 40)):
        close = 10.0
        for i in range(n):
            close = close if code == "FLAT" else close * (1 + rng.gauss(0, 0.02))
            bars.append((code, date(2020, 1, 1) + timedelta(days=i), close + rng.random() * (code != "FLAT"), close * 0.99, close))
    bad = [("LONG", date(2019, 1, 1), None, 1.0, 1.0), ("LONG", date(2019, 1, 2), 1.0, 1.0, 0.0)]
    df = spark.createDataFrame(bars + bad, "ts_code string, trade_date date, high double, low double, close double").repartition(5)
    expected = {}
    for code in {b[0] for b in bars}:
        own = [b for b in bars if b[0] == code]
        expected.update({(code, b[1]): v for b, v in zip(own, one_by_one([b[2:] for b in own]))})
    check(technical_indicators(df).collect(), expected)


def test_sample_indicators_equal_the_series_computed_one_by_one(spark, sf001):
    adjusted = prices.adjusted_prices(spark, sf001).filter("adjustment_type = 'FWD' and high > 0 and low > 0 and close > 0").orderBy("trade_date").collect()
    expected = {}
    for code in {r.ts_code for r in adjusted}:
        own = [r for r in adjusted if r.ts_code == code]
        expected.update({(code, r.trade_date): v for r, v in zip(own, one_by_one([(r.high, r.low, r.close) for r in own]))})
    check(prices.technical_indicators(spark, sf001).collect(), expected)


def test_faded_sums_cross_blocks(spark):
    rows = spark.range(300).select(F.lit("a").alias("s"), "id", F.when(F.col("id") % 7 != 3, F.col("id") % 11 - 5.0).alias("x"))
    got = {r.id: r.y for r in faded_sums(rows, "s", "id", {"y": (F.col("x"), 0.8)}).collect()}
    y = 0.0
    for i in range(300):
        y = 0.8 * y + (i % 11 - 5.0 if i % 7 != 3 else 0.0)
        assert got[i] == pytest.approx(y, rel=1e-9, abs=1e-9)
