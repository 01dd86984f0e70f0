"""Accept and reject cases of the declared table contracts, one pair per rule family."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barvault.operators.table_contracts import CONTRACTS, Contract, Key, admit_batch, audit_table, audit_table_keys

# Made-up UIDs and rows for the accept/reject cases below.
U = "00000000-0000-4000-8000-00000000000{}"


def test_repeated_entity_uid_is_rejected(spark):
    rows = [(1, U.format(1), "Co A", "COMPANY"), (2, U.format(1), "Co B", "COMPANY")]
    df = spark.createDataFrame(rows, "entity_id long, entity_uid string, canonical_name string, entity_type string")
    got = audit_table_keys(df, CONTRACTS["entities"]).collect()
    assert [(r["check_name"], r["n"]) for r in got] == [("entity_uid", 2)]
    assert audit_table(df, CONTRACTS["entities"]).count() == 0


def test_ticker_reused_after_end_is_accepted_but_two_current_rows_are_not(spark):
    schema = ("identifier_id long, instrument_id long, provider string, identifier_type string, identifier string, "
              "valid_from date, valid_to date")
    reuse = [(1, 1, "X", "TICKER", "ABC", dt.date(2015, 1, 1), dt.date(2020, 12, 31)),
             (2, 2, "X", "TICKER", "ABC", dt.date(2025, 1, 1), None)]
    assert audit_table_keys(spark.createDataFrame(reuse, schema), CONTRACTS["instrument_identifiers"]).count() == 0
    two_current = reuse[1:] + [(3, 3, "X", "TICKER", "ABC", dt.date(2025, 6, 1), None)]
    got = audit_table_keys(spark.createDataFrame(two_current, schema), CONTRACTS["instrument_identifiers"]).collect()
    assert [r["check_name"] for r in got] == ["identifier_current"]


def test_source_priority_rejects_two_active_primaries_and_a_repeated_rank(spark):
    schema = "dataset_source_id long, dataset_id long, source_id long, role string, priority_rank int, is_active boolean"
    rows = [(1, 1, 10, "PRIMARY", 1, True), (2, 1, 11, "PRIMARY", 2, True), (3, 1, 12, "FALLBACK", 2, True),
            (4, 1, 13, "PRIMARY", 3, False)]
    got = sorted(r["check_name"] for r in
                 audit_table_keys(spark.createDataFrame(rows, schema), CONTRACTS["dataset_sources"]).collect())
    assert got == ["dataset_active_primary", "dataset_rank"]


def test_artifact_hash_may_repeat_across_runs_but_not_within_one(spark):
    h = "a" * 64
    schema = ("artifact_id long, artifact_uid string, dataset_id long, source_id long, run_id long, "
              "artifact_type string, content_hash string, retrieved_at timestamp")
    t = dt.datetime(2026, 8, 1)
    ok = [(1, U.format(1), 1, 1, 1, "FILE", h, t), (2, U.format(2), 1, 1, 2, "FILE", h, t),
          (3, U.format(3), 1, 1, None, "FILE", h, t), (4, U.format(4), 1, 1, None, "FILE", h, t)]
    assert audit_table_keys(spark.createDataFrame(ok, schema), CONTRACTS["raw_artifacts"]).count() == 0
    bad = ok + [(5, U.format(5), 1, 1, 1, "FILE", h, t)]
    got = audit_table_keys(spark.createDataFrame(bad, schema), CONTRACTS["raw_artifacts"]).collect()
    assert [r["check_name"] for r in got] == ["run_content"]


def test_watchlist_item_needs_exactly_one_uid(spark):
    schema = "item_id long, watchlist_id long, entity_uid string, instrument_uid string"
    rows = [(1, 1, U.format(1), None), (2, 1, None, U.format(2)), (3, 1, U.format(3), U.format(4)), (4, 1, None, None),
            (5, 1, U.format(1), None)]
    df = spark.createDataFrame(rows, schema)
    rules = sorted((r["row_id"], r["rule"]) for r in audit_table(df, CONTRACTS["watchlist_items"]).collect())
    assert rules == [(3, "entity_uid_xor_instrument_uid"), (4, "entity_uid_xor_instrument_uid")]
    keys = [r["check_name"] for r in audit_table_keys(df, CONTRACTS["watchlist_items"]).collect()]
    assert keys == ["list_entity"]


def test_positions_admission_against_stored_rows_and_within_the_batch(spark):
    schema = ("position_id long, account_id long, instrument_uid string, quantity double, currency_code string, "
              "as_of_date date, status string")
    d = dt.date(2026, 8, 1)
    stored = spark.createDataFrame([(1, 1, U.format(1), 100.0, "CNY", d, "OPEN")], schema)
    batch = spark.createDataFrame([
        (2, 2, U.format(1), 100.0, "CNY", d, "OPEN"),      # another account: accepted
        (3, 1, U.format(1), 50.0, "CNY", d, "CLOSED"),     # closed rows may repeat: accepted
        (4, 1, U.format(1), 10.0, "CNY", d, "OPEN"),       # a second open row: rejected
        (5, 3, U.format(2), 10.0, "CNY", d, "OPEN"),       # first open row of account 3: accepted
        (6, 3, U.format(2), 20.0, "CNY", d, "OPEN"),       # repeats it within the batch: rejected
        (7, 3, U.format(3), 1.0, "CNY", d, "OPENED"),      # unknown status: rejected
    ], schema)
    accepted, rejected = admit_batch(stored, batch, CONTRACTS["positions"], "position_id")
    assert sorted(r["position_id"] for r in accepted.collect()) == [2, 3, 5]
    assert sorted((r["position_id"], r["reason"]) for r in rejected.collect()) == [
        (4, "open_position_exists"), (6, "open_position_duplicate"), (7, "status_enum")]


def test_omitted_columns_take_their_defaults(spark):
    df = spark.createDataFrame([(1, "w1")], "watchlist_id long, name string")
    batch = spark.createDataFrame([(1, 1, U.format(1), None)],
                                  "item_id long, watchlist_id long, entity_uid string, instrument_uid string")
    accepted, rejected = admit_batch(batch.limit(0), batch, CONTRACTS["watchlist_items"], "item_id")
    assert rejected.count() == 0 and accepted.select(F.col("status")).first()[0] == "ACTIVE"
    assert df.count() == 1


def test_batch_admission_equals_rows_coming_one_by_one(spark):

    rng, schema = random.Random(6), "list_id long, item_id long, watchlist_id long, entity_uid string, instrument_uid string"
    contract = Contract("made_up", "item_id", keys=[Key("a", ("watchlist_id",)), Key("b", ("entity_uid",)), Key("c", ("instrument_uid",), "watchlist_id > 3")])
    rows = [(0, i, rng.choice([None, *range(12)]), rng.choice([None, *map(str, range(12))]), rng.choice([None, *map(str, range(9))])) for i in range(60)]

    def claims(r):
        return [(n, v) for n, v in (("a", r[2]), ("b", r[3]), ("c", r[4] if (r[2] or 0) > 3 else None)) if v is not None]

    held, expected = {c for r in rows[:5] for c in claims(r)}, {}
    stored = set(held)
    for r in rows[5:]:
        clash = next((f"{n}_exists" for n, v in claims(r) if (n, v) in stored), None) or next((f"{n}_duplicate" for n, v in claims(r) if (n, v) in held), None)
        expected[r[1]] = clash
        if clash is None:
            held |= set(claims(r))
    accepted, rejected = admit_batch(spark.createDataFrame(rows[:5], schema), spark.createDataFrame(rows[5:], schema), contract, "item_id")
    assert {**{r.item_id: None for r in accepted.collect()}, **{r.item_id: r.reason for r in rejected.collect()}} == expected
    assert None in expected.values() and any(v and v.endswith("_duplicate") for v in expected.values())
