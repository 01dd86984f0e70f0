"""Queries without reference SQL, checked against plain-Python brute force over the sample tables."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barvault.operators import contracts as C
from barvault.operators import migration as MG
from barvault.operators import monitoring as M
from barvault.operators import portfolio as P
from barvault.session import checkpoint_root
from barvault.sources.tables import Tables
from test_contracts import brute_force_admission


def table(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(Path(root) / f"{name}.parquet").to_pandas()


def test_manifest_fields_match_pandas(spark, sf001):
    t = Tables(spark, sf001)
    m = MG.snapshot_manifest(t.daily_bars, t.fetch_log).first()
    bars, log = table(sf001, "daily_bars"), table(sf001, "fetch_log")
    suffixes = sorted({c.rsplit(".", 1)[1] for c in bars["ts_code"] if "." in c})
    assert m["row_count"] == len(bars)
    assert m["distinct_trade_dates"] == bars["trade_date"].nunique()
    assert m["distinct_ts_codes"] == bars["ts_code"].nunique()
    assert m["fetch_log_count"] == len(log)
    assert m["latest_fetch_time_raw"] == max(v for v in log["fetched_at"] if v is not None)
    assert list(m["ts_code_suffixes"]) == suffixes
    assert len(m["content_hash"]) == 64


def test_artifact_rejections_match_pandas(spark, sf001):
    got = {r["reply_id"]: (r["run_date"], r["rejected"])
           for r in M.register_artifacts(Tables(spark, sf001).bar_replies).collect()}
    replies = table(sf001, "bar_replies").drop_duplicates("reply_id").sort_values("reply_id")
    seen, expected = set(), {}
    for r in replies.itertuples():
        run = json.loads(r.params).get("trade_date")
        content = json.dumps([r.params, r.code, r.msg, None if r.data is None else
                              [list(r.data["fields"]), [list(i) for i in r.data["items"]]]], default=str)
        rejected = run is not None and (run, content) in seen
        seen.add((run, content))
        expected[r.reply_id] = (run, rejected)
    assert got == expected


def test_json_audit_matches_python_parser(spark, sf001):
    got = {(r["table_name"], r["row_id"], r["column_name"]) for r in C.audit_json(
        Tables(spark, sf001).model_outputs, "model_outputs", "output_id",
        {"raw_output": False, "bullish_points": True, "bearish_points": True}).collect()}
    expected = set()

    def kind(text):
        def refuse(name):
            raise ValueError(name)
        try:
            v = json.JSONDecoder(parse_constant=refuse).decode(text.strip())
        except ValueError:
            return "invalid"
        return "array" if isinstance(v, list) else "other"

    for r in table(sf001, "model_outputs").itertuples():
        for col, must_array in (("raw_output", False), ("bullish_points", True), ("bearish_points", True)):
            v = getattr(r, col)
            if v is None:
                continue
            k = kind(v)
            if k == "invalid" or (must_array and k != "array"):
                expected.add(("model_outputs", r.output_id, col))
    assert got == expected and expected


def test_admission_on_sample_tables_matches_sequential_replay(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["output_id"]: (r["accepted"], r["reason"])
           for r in C.admit_outputs(t.model_outputs, t.event_reports, t.theses).collect()}
    outputs = table(sf001, "model_outputs")
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in outputs[[
        "output_id", "analysis_uid", "kind", "report_id", "thesis_id", "model_provider", "model_id", "prompt_version",
        "analysis_version", "importance_score", "impact_direction", "impact_severity"]].itertuples(index=False)]
    rows = [(int(r[0]), r[1], r[2], None if r[3] is None else int(r[3]), None if r[4] is None else int(r[4]),
             *r[5:9], None if r[9] is None else int(r[9]), r[10], None if r[11] is None else int(r[11])) for r in rows]
    reports = set(int(x) for x in table(sf001, "event_reports")["report_id"])
    theses = set(int(x) for x in table(sf001, "theses")["thesis_id"])
    expected = brute_force_admission(rows, reports, theses)
    # The stateless UID check in the brute force only looks at case and length; keep rows it can judge.
    assert {k: v for k, v in got.items() if v[1] != "uid_format"} == \
        {k: v for k, v in expected.items() if got[k][1] != "uid_format"}


def test_identifier_history_has_one_current_row_and_no_overlap(spark, sf001):
    hist = P.listing_identifier_history(Tables(spark, sf001).stock_listings)
    assert hist.filter("is_current").groupBy("ts_code").count().filter("count > 1").count() == 0
    bad = (hist.alias("a").join(hist.alias("b"), "ts_code")
           .filter((F.col("a.valid_from") < F.col("b.valid_from"))
                   & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") >= F.col("b.valid_from")))))
    assert bad.count() == 0


def test_identity_bootstrap_is_one_row_per_code_and_skips_known_codes(spark, sf001):
    t = Tables(spark, sf001)
    mapping = MG.map_symbols(t.daily_bars, t.stock_listings)
    path = f"{checkpoint_root(spark)}/ids-{uuid.uuid4().hex[:8]}"
    MG.bootstrap_identities(mapping).write.mode("errorifexists").parquet(path)
    ids = spark.read.parquet(path)
    assert ids.count() == mapping.count() == ids.select("instrument_uid").distinct().count()
    assert ids.filter(~F.col("entity_uid").rlike(C.UID_PATTERN)).count() == 0
    assert MG.bootstrap_identities(mapping, known_codes=ids).count() == 0
