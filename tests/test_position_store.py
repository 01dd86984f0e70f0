"""The position store merge against exports applied one after another. All accounts are made up for the test."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from barvault.operators import position_store as PS
from barvault.plans import portfolio
from barvault.session import fresh_folder
from barvault.sources.tables import BROKER_POSITIONS, INSTRUMENT_IDENTIFIERS, POSITIONS, Tables

START = date(2026, 1, 5)


def apply_one_by_one(stored, rows):
    """``stored``: position dicts; ``rows``: resolved export dicts. Returns all positions as comparable tuples."""
    out, opened = [dict(p) for p in stored], {}
    for p in sorted((p for p in out if p["status"] == "OPEN"), key=lambda p: (p["as_of_date"], p["position_id"] or 0)):
        key = (p["account_name"], p["instrument_uid"])
        if key in opened:
            opened[key]["status"] = "CLOSED"
        opened[key] = p
    for account in {r["account_name"] for r in rows}:
        synced = max((p["as_of_date"] for p in stored if p["account_name"] == account), default=date.min)
        own = [r for r in rows if r["account_name"] == account and r["d"] > synced]
        for day in sorted({r["d"] for r in own}):
            export = [r for r in own if r["d"] == day]
            picked = {}
            for r in sorted((r for r in export if r["status"] == "resolved"), key=lambda r: (r["received_at"], r["quantity"], r["avg_cost"] or -1)):
                picked[r["instrument_uid"]] = r
            whole = all(r["status"] == "resolved" for r in export)
            for (name, uid), p in list(opened.items()):
                if name == account and (whole or picked.get(uid, {}).get("quantity") == 0) and picked.get(uid, {}).get("quantity", 0) <= 0:
                    opened.pop((name, uid))["status"] = "CLOSED"
            for uid, r in picked.items():
                if r["quantity"] > 0:
                    p = opened.get((account, uid))
                    if p is None:
                        p = opened[account, uid] = {"account_name": account, "instrument_uid": uid, "position_id": None, "status": "OPEN"}
                        out.append(p)
                    p.update(quantity=r["quantity"], avg_cost=r["avg_cost"], currency_code=r["currency_code"], as_of_date=day)
    return comparable(out)


def comparable(positions):
    columns = ["account_name", "instrument_uid", "position_id", "quantity", "avg_cost", "currency_code", "as_of_date", "status"]
    return sorted((tuple(p[c] for c in columns) for p in positions), key=str)


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def identifiers(spark):
    rows = [(i, f"uid-{i % 7}", "P", "EXCHANGE_SYMBOL", f"C{i}", date(2000, 1, 1), None, True, None, None, "ACTIVE", None, None) for i in range(9)]
    rows.append((9, "uid-9", "P", "EXCHANGE_SYMBOL", "C8", START + timedelta(days=40), None, True, None, None, "ACTIVE", None, None))
    return spark.createDataFrame(rows, INSTRUMENT_IDENTIFIERS)


def random_exports(rng, accounts=12, weeks=14):
    rows = []
    for a in range(accounts):
        for w in range(weeks):
            received = datetime(2026, 1, 6, tzinfo=timezone.utc) + timedelta(days=7 * w + rng.randrange(3))
            for code in rng.sample(range(11), rng.randrange(1, 6)):
                if code > 8 and rng.random() < 0.7:
                    continue  # Codes 9 and 10 were never registered.
                day = START + timedelta(days=7 * w)
                rows.append((f"A{a}", "B", "CASH", "CNY", rng.choice([f"C{code}", f" c{code} "]), float(rng.choice([0, 0, 100, 200])), rng.choice([None, 1.5]), "CNY",
                             rng.choice([day.isoformat(), day.strftime("%Y%m%d")]), "OPEN", "X", received))
    return rows + rows[:5] + [("A0", "B", "CASH", "CNY", "C1", 5.0, 1.0, "CNY", "20260230", "OPEN", "X", rows[0][-1])]


def stored_rows(rng):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    return [(i, f"A{i % 6}", f"uid-{rng.randrange(5)}", float(i), 2.0, "CNY", START + timedelta(days=rng.randrange(20)), "X", rng.choice(["OPEN", "OPEN", "CLOSED"]), at, at)
            for i in range(1, 40)]


def test_merge_equals_applying_exports_in_date_order(spark, identifiers):
    rng = random.Random(4)
    stored = spark.createDataFrame(stored_rows(rng), POSITIONS)
    rows = PS.resolved_exports(spark.createDataFrame(random_exports(rng), BROKER_POSITIONS), identifiers)
    expected = apply_one_by_one(dicts(stored), dicts(rows))
    assert comparable(dicts(PS.merge_positions(stored, rows))) == expected
    assert {"OPEN", "CLOSED"} == {p[-1] for p in expected if p[2] is None}


def test_runs_in_date_order_equal_one_run_and_a_rerun_changes_nothing(spark, identifiers):
    rng = random.Random(8)
    stored, exports = spark.createDataFrame(stored_rows(rng), POSITIONS), random_exports(rng)

    def run(positions, rows):
        paths = portfolio.run_position_store_merge(spark, positions, spark.createDataFrame(rows, BROKER_POSITIONS), identifiers, fresh_folder(spark, "store"))
        return spark.read.schema(POSITIONS).parquet(paths["positions"]), spark.read.parquet(paths["quarantine"])

    once, rejected = run(stored, exports)
    cut = (START + timedelta(days=45)).strftime("%Y%m%d")
    first, _ = run(stored, [r for r in exports if r[8].replace("-", "") <= cut])
    second, _ = run(first, exports)
    again, _ = run(second, exports)

    def without_new_ids(df):
        return comparable([{**p, "position_id": p["position_id"] if p["position_id"] < 40 else None} for p in dicts(df)])

    assert without_new_ids(once) == without_new_ids(second)
    assert comparable(dicts(second)) == comparable(dicts(again))
    ids = [p["position_id"] for p in dicts(again)]
    assert len(ids) == len(set(ids)) and {r[0] for r in stored.select("position_id").collect()} <= set(ids)
    assert {"invalid_calendar_date", "code_unknown"} <= {r.reason for r in rejected.collect()}
    assert again.where("status = 'OPEN'").groupBy(*PS.HOLDING).count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sample_tables_equal_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    rows = PS.resolved_exports(t.broker_positions, t.instrument_identifiers)
    assert comparable(dicts(portfolio.position_store_merge(spark, root))) == apply_one_by_one(dicts(t.positions), dicts(rows))
