"""Contract audits and sequential admission, checked against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barvault.operators import contracts as C
from barvault.sources.tables import EVENT_REPORTS, MODEL_OUTPUTS, THESES

T = dt.datetime(2026, 8, 1)


def uid(n: int) -> str:
    return f"{n:08x}-0000-4000-8000-{n:012x}"


# Made-up model outputs for the tests below.
def output(oid, u, report=1, thesis=None, version="v1", kind="GENERIC", score=3, direction=None, severity=None):
    return (oid, u, kind, report, thesis, "prov", "model", "p1", version, score, direction, severity, False,
            None, None, None, None, None, T)


def brute_force_admission(rows, reports, theses):
    """Admit rows one at a time in output_id order, exactly as a constrained store would."""
    seen_uid, seen_version, result = set(), set(), {}
    contract_fail = {}
    for r in rows:
        oid, u, kind, rep, th, prov, model, prompt, ver, score, direction, sev = r[:12]
        fails = []
        if kind not in ("GENERIC", "THESIS"):
            fails.append("kind_enum")
        if u is not None and len(u) != 36:
            fails.append("analysis_uid_length")
        if score is not None and not 1 <= score <= 5:
            fails.append("importance_score_range")
        if kind == "THESIS" and th is None:
            fails.append("thesis_id_required")
        if kind == "THESIS" and direction not in ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"):
            fails.append("impact_direction_enum")
        if kind == "THESIS" and (sev is None or not 1 <= sev <= 5):
            fails.append("impact_severity_range")
        if kind == "GENERIC" and th is not None:
            fails.append("thesis_id_null")
        contract_fail[oid] = fails
    for r in sorted(rows, key=lambda x: x[0]):
        oid, u, kind, rep, th, prov, model, prompt, ver = r[:9]
        key = (rep, th, prov, model, prompt, ver)
        reason = None
        if contract_fail[oid]:
            reason = contract_fail[oid][0]
        elif u is not None and (u.lower() != u or len(u) != 36):
            reason = "uid_format"
        elif rep is not None and rep not in reports:
            reason = "missing_report"
        elif th is not None and th not in theses:
            reason = "missing_thesis"
        elif u in seen_uid:
            reason = "duplicate_uid"
        elif None not in key and key in seen_version:
            reason = "duplicate_version"
        if reason is None:
            seen_uid.add(u)
            if None not in key:
                seen_version.add(key)
        result[oid] = (reason is None, reason)
    return result


def test_admission_matches_sequential_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for oid in range(1, 121):
        u = uid(rng.randint(1, 40))
        if rng.random() < 0.05:
            u = u.upper()
        kind = "THESIS" if rng.random() < 0.3 else "GENERIC"
        thesis = rng.choice([1, 2, 99]) if kind == "THESIS" else (5 if rng.random() < 0.03 else None)
        rows.append(output(oid, u, report=rng.choice([1, 2, 3, 404]), thesis=thesis, version=rng.choice(["v1", "v2"]),
                           kind=kind, score=rng.choice([1, 3, 5, 0, 9, None]),
                           direction=rng.choice(["POSITIVE", "NEGATIVE", None]) if kind == "THESIS" else None,
                           severity=rng.choice([1, 4, 6]) if kind == "THESIS" else None))
    # A chain: 201 blocks 202 by version, 202 would have blocked 203 by uid.
    chain = dict(report=2, thesis=1, kind="THESIS", direction="MIXED", severity=2)
    rows += [output(201, uid(900), version="v7", **chain), output(202, uid(901), version="v7", **chain),
             output(203, uid(901), version="v8", **chain)]
    reports = {1, 2, 3}
    theses = {1, 2, 5}
    outputs = spark.createDataFrame(rows, MODEL_OUTPUTS)
    rep_df = spark.createDataFrame([(r,) for r in reports], "report_id long").select(
        *[F.col("report_id") if f.name == "report_id" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in EVENT_REPORTS.fields])
    th_df = spark.createDataFrame([(t,) for t in theses], "thesis_id long").select(
        *[F.col("thesis_id") if f.name == "thesis_id" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in THESES.fields])
    got = {r["output_id"]: (r["accepted"], r["reason"]) for r in C.admit_outputs(outputs, rep_df, th_df).collect()}
    assert got == brute_force_admission(rows, reports, theses)
    assert got[201] == (True, None) and got[202] == (False, "duplicate_version") and got[203] == (True, None)


def test_unique_keys_ignore_nulls_and_normalise_dates(spark):
    bars = spark.createDataFrame([("A.SH", "20260817"), ("A.SH", "2026-08-17"), ("A.SH", "20260230"),
                                  ("B.SZ", "20260817"), (None, "20260817"), (None, "20260817")],
                                 "ts_code string, trade_date string")
    got = C.audit_unique([C.UniqueKey("bars_key", bars, C.bar_key_columns())]).collect()
    assert [(r["check_name"], list(r["key_values"]), r["n"]) for r in got] == [("bars_key", ["A.SH", "2026-08-17"], 2)]


def test_foreign_keys_count_children_per_missing_value(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (7,)], "report_id long")
    parent = spark.createDataFrame([(1,), (7,)], "report_id long")
    got = C.audit_foreign_keys([C.Reference("x.report_id", child, "report_id", parent, "report_id")]).collect()
    assert [(r["missing_value"], r["n"]) for r in got] == [(2, 2)]


def test_identifier_resolution_allows_reuse_and_flags_overlap(spark):
    import datetime as d
    history = spark.createDataFrame([
        ("ABC", "old co", d.date(2015, 1, 1), d.date(2020, 12, 31)),
        ("ABC", "new co", d.date(2025, 1, 1), None),
        ("XYZ", "one", d.date(2020, 1, 1), None), ("XYZ", "two", d.date(2021, 1, 1), None)],
        "identifier string, holder string, valid_from date, valid_to date")
    facts = spark.createDataFrame([("ABC", d.date(2018, 5, 1)), ("ABC", d.date(2026, 1, 2)), ("ABC", d.date(2022, 1, 1)),
                                   ("XYZ", d.date(2022, 1, 1)), ("QQQ", d.date(2022, 1, 1))],
                                  "code string, on date")
    from barvault.operators.portfolio import resolve_identifiers
    got = sorted((r["code"], str(r["on"]), r["holder"], r["status"])
                 for r in resolve_identifiers(facts, history, "code", "on").collect())
    assert got == [("ABC", "2018-05-01", "old co", "resolved"), ("ABC", "2022-01-01", None, "unresolved"),
                   ("ABC", "2026-01-02", "new co", "resolved"), ("QQQ", "2022-01-01", None, "unresolved"),
                   ("XYZ", "2022-01-01", None, "ambiguous")]


def test_privacy_audit_names_undeclared_columns_and_planted_credentials(spark):
    # Made-up rows: the token is invented for this test.
    outputs = spark.createDataFrame([(1, 7, "fine"), (2, None, "token = abcd1234")], "output_id long, thesis_id long, summary string")
    found = {(r.column_name, r.finding, r.n) for r in C.audit_privacy({"model_outputs": outputs}).collect()}
    assert found == {("thesis_id", "not_public", 2), ("summary", "credential_value:credential_assignment", 1)}
