"""Column functions: dates, instants, codes, URLs and JSON validity, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from barvault.functions.codes import code_mic, code_suffix, code_symbol
from barvault.functions.dates import date_error, is_canonical_date, parse_date
from barvault.functions.instants import instant_error, to_utc
from barvault.functions.json_text import json_kind_col, json_kind_of
from barvault.functions.urls import normalize_url

ACCEPTED = {"20260814": dt.date(2026, 8, 14), "2026-08-14": dt.date(2026, 8, 14), "20240229": dt.date(2024, 2, 29),
            "19910403": dt.date(1991, 4, 3), " 20260814\t": dt.date(2026, 8, 14)}
REJECTED = ["20260230", "20261340", "20260229", "abcdefgh", "2026/08/14", "2026081", "", "   ", "00000101",
            "2026-8-14", "2026-08-14x", "２０２６０８１４"]


def test_dates_accept_and_reject(spark):
    rows = [(k,) for k in ACCEPTED] + [(k,) for k in REJECTED] + [(None,)]
    df = spark.createDataFrame(rows, "raw string").select(
        "raw", parse_date(F.col("raw")).alias("d"), date_error(F.col("raw")).alias("e"),
        is_canonical_date(F.col("raw")).alias("c"))
    got = {r["raw"]: r for r in df.collect()}
    for raw, expected in ACCEPTED.items():
        assert got[raw]["d"] == expected and got[raw]["e"] is None
    for raw in REJECTED + [None]:
        assert got[raw]["d"] is None and got[raw]["e"] is not None
    assert got["2026-08-14"]["c"] is True
    assert got["20260814"]["c"] is False
    assert got[None]["c"] is False


def _python_utc(raw: str, zone: str) -> dt.datetime:
    """Brute-force reading of one instant with the standard library."""
    s = raw.strip().replace(" ", "T")
    if s.endswith("Z"):
        aware = dt.datetime.fromisoformat(s[:-1]).replace(tzinfo=dt.timezone.utc)
    elif "+" in s[10:] or "-" in s[10:]:
        aware = dt.datetime.fromisoformat(s)
    else:
        aware = dt.datetime.fromisoformat(s).replace(tzinfo=ZoneInfo(zone))
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


INSTANTS = [
    ("2026-08-16T23:39:29", "Asia/Shanghai"),
    ("2026-08-17 18:32:14", "Asia/Shanghai"),
    ("2026-08-20T21:55:33.987654", "Asia/Shanghai"),
    ("2026-08-20T13:55:33Z", "Asia/Shanghai"),
    ("2026-08-20T21:55:33+08:00", "Europe/London"),
    ("2026-08-20T01:00:00-05:30", "UTC"),
    ("2026-03-08T02:30:00", "America/New_York"),
    ("2026-11-01T01:30:00", "America/New_York"),
    (" 2026-08-16T23:39:29 ", "Asia/Hong_Kong"),
]


def test_instants_match_standard_library(spark):
    df = spark.createDataFrame(INSTANTS, "raw string, zone string").select(
        "raw", "zone", to_utc(F.col("raw"), F.col("zone")).alias("utc"))
    for r in df.collect():
        assert r["utc"] == _python_utc(r["raw"], r["zone"]), (r["raw"], r["zone"])


def test_instants_refuse_to_guess_a_zone(spark):
    rows = [("2026-08-16T23:39:29Z", None), ("2026-08-16T23:39:29+08:00", ""), ("2026-08-16T23:39:29", "Mars/Olympus"),
            ("not a time", "Asia/Shanghai"), ("2026-02-30T10:00:00", "Asia/Shanghai"), (None, "Asia/Shanghai")]
    df = spark.createDataFrame(rows, "raw string, zone string").select(
        to_utc(F.col("raw"), F.col("zone")).alias("utc"), instant_error(F.col("raw"), F.col("zone")).alias("e"))
    for r in df.collect():
        assert r["utc"] is None and r["e"] is not None


def test_fixture_fetch_times_convert_to_expected_utc(spark):
    rows = [("2026-08-16T23:39:29",), ("2026-08-17T18:32:14",), ("2026-08-20T21:55:33",)]
    got = [r[0] for r in spark.createDataFrame(rows, "raw string")
           .select(to_utc(F.col("raw"), F.lit("Asia/Shanghai"))).collect()]
    assert got == [dt.datetime(2026, 8, 16, 15, 39, 29), dt.datetime(2026, 8, 17, 10, 32, 14),
                   dt.datetime(2026, 8, 20, 13, 55, 33)]


def test_codes(spark):
    rows = [("600519.SH",), ("000001.SZ",), ("830001.BJ",), ("12345.XX",), ("600000",), ("600000.sh",), ("a.b.SZ",)]
    got = {r[0]: tuple(r[1:]) for r in spark.createDataFrame(rows, "c string").select(
        "c", code_symbol(F.col("c")), code_suffix(F.col("c")), code_mic(F.col("c"))).collect()}
    assert got["600519.SH"] == ("600519", "SH", "XSHG")
    assert got["000001.SZ"] == ("000001", "SZ", "XSHE")
    assert got["830001.BJ"] == ("830001", "BJ", "XBSE")
    assert got["12345.XX"] == ("12345", "XX", None)
    assert got["600000"] == ("600000", None, None)
    assert got["600000.sh"] == ("600000", "sh", None)
    assert got["a.b.SZ"] == ("a", "SZ", "XSHE")


@pytest.mark.parametrize("raw,expected", [
    (" HTTPS://News.Example.COM/a/b/?utm_source=x&id=3#frag ", "https://news.example.com/a/b?id=3"),
    ("https://example.com/", "https://example.com/"),
    ("https://example.com/x/?utm_source=a&utm_medium=b", "https://example.com/x"),
    ("http://Example.com/Path/Case", "http://example.com/Path/Case"),
    ("https://example.com/a?b=1&utm_x=2&c=3", "https://example.com/a?b=1&c=3"),
])
def test_url_normalisation(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "u string").select(normalize_url(F.col("u"))).first()[0]
    assert got == expected


def test_json_validity(spark):
    # Made-up stored values: valid, truncated, single-quoted, repeated keys, NaN and trailing text.
    cases = {'["a", "b"]': "array", '{"a": 1, "a": 2}': "object", ' 12 ': "scalar", '["a", "b"': "invalid",
             "['a']": "invalid", '{"x": NaN}': "invalid", '[1] x': "invalid", '': "invalid"}
    for text, kind in cases.items():
        assert json_kind_of(text) == kind
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["k"] for r in df.select("t", json_kind_col(F.col("t")).alias("k")).collect()}
    assert got == {**cases, None: None}
