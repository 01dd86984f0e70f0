"""Declared contracts of the canonical and private tables, and batch admission against them.

A contract is data: required columns, allowed values, fixed lengths, ranges,
either-or pairs, unique keys (some only over rows matching a condition, like a
partial unique index) and defaults for omitted columns. ``audit_table`` and
``audit_table_keys`` check whole tables; ``admit_batch`` accepts or rejects a
batch the way a constrained store would, within the batch and against the
stored rows. A rule over a NULL value passes unless the column is required, and
a key containing NULL never collides.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.operators.contracts import RowRule, TableContract, UniqueKey, audit_rows, audit_unique
from barvault.operators.ranking import with_positions
from barvault.session import checkpoint_root


@dataclass(frozen=True)
class Key:
    name: str
    columns: tuple[str, ...]
    where: str | None = None  # SQL condition of a partial unique key


@dataclass
class Contract:
    table: str
    row_id: str
    required: list[str] = field(default_factory=list)
    enums: dict[str, list[str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    exactly_one_of: list[tuple[str, str]] = field(default_factory=list)
    keys: list[Key] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)


ACTIVE_STATUS = ["ACTIVE", "DEGRADED", "SUSPENDED"]
ROLES = ["PRIMARY", "ACQUIRER", "TARGET", "ISSUER", "AFFECTED", "RELATED"]

# Allowed values, keys and defaults of the stored tables, as the schema declares them.
CONTRACTS: dict[str, Contract] = {c.table: c for c in [
    Contract("data_sources", "source_id", ["source_code", "source_name", "source_type"],
             {"source_type": ["MARKET_DATA", "FUNDAMENTALS", "MACRO", "FILINGS", "NEWS", "MANUAL"],
              "status": ACTIVE_STATUS},
             keys=[Key("source_code", ("source_code",))], defaults={"status": "ACTIVE"}),
    Contract("datasets", "dataset_id", ["dataset_code", "dataset_name", "dataset_type", "granularity", "write_mode"],
             {"dataset_type": ["PRICE_DAILY", "PRICE_MINUTE", "FINANCIAL", "MACRO", "FILINGS", "EVENTS"],
              "granularity": ["DAILY", "MINUTE", "QUARTERLY", "ANNUAL", "EVENT"],
              "write_mode": ["APPEND", "UPSERT", "SNAPSHOT"], "status": ACTIVE_STATUS},
             keys=[Key("dataset_code", ("dataset_code",))], defaults={"status": "ACTIVE"}),
    Contract("dataset_sources", "dataset_source_id", ["dataset_id", "source_id", "role", "priority_rank"],
             {"role": ["PRIMARY", "FALLBACK", "ARCHIVE"]},
             keys=[Key("dataset_source", ("dataset_id", "source_id")),
                   Key("dataset_rank", ("dataset_id", "priority_rank")),
                   Key("dataset_active_primary", ("dataset_id",), "role = 'PRIMARY' AND is_active")],
             defaults={"is_active": True}),
    Contract("entities", "entity_id", ["entity_uid", "canonical_name", "entity_type"],
             {"entity_type": ["COMPANY", "GOVERNMENT", "INDEX_PROVIDER", "ETF_ISSUER", "FUND_MANAGER",
                              "SUPRA_NATIONAL", "OTHER"], "status": ["ACTIVE", "INACTIVE", "MERGED", "DELISTED"]},
             {"entity_uid": 36}, keys=[Key("entity_uid", ("entity_uid",))], defaults={"status": "ACTIVE"}),
    Contract("entity_identifiers", "entity_identifier_id",
             ["entity_id", "provider", "identifier_type", "identifier", "valid_from"],
             {"identifier_type": ["LEI", "SEC_CIK", "PROVIDER_COMPANY_ID", "GLEIF", "OTHER"]},
             keys=[Key("identifier_period", ("provider", "identifier_type", "identifier", "valid_to")),
                   Key("identifier_current", ("provider", "identifier_type", "identifier"), "valid_to IS NULL")],
             defaults={"is_primary": False}),
    Contract("instruments", "instrument_id", ["instrument_uid", "instrument_type", "primary_symbol", "exchange_code",
                                               "currency_code"],
             {"instrument_type": ["EQUITY", "ADR", "ETF", "INDEX", "FX", "FUTURE", "OPTION", "BOND", "COMMODITY",
                                  "CRYPTO"], "status": ["ACTIVE", "SUSPENDED", "DELISTED", "PENDING"]},
             {"instrument_uid": 36}, keys=[Key("instrument_uid", ("instrument_uid",))], defaults={"status": "ACTIVE"}),
    Contract("instrument_identifiers", "identifier_id",
             ["instrument_id", "provider", "identifier_type", "identifier", "valid_from"],
             {"identifier_type": ["TICKER", "EXCHANGE_SYMBOL", "ISIN", "CUSIP", "SEDOL", "FIGI", "CURRENCY_PAIR"]},
             keys=[Key("identifier_period", ("provider", "identifier_type", "identifier", "valid_to")),
                   Key("identifier_current", ("provider", "identifier_type", "identifier"), "valid_to IS NULL")],
             defaults={"is_primary": False}),
    Contract("ingest_runs", "run_id", ["dataset_id", "source_id", "trigger_type", "started_at"],
             {"trigger_type": ["SCHEDULED", "MANUAL", "BACKFILL"], "status": ["RUNNING", "SUCCESS", "FAILED", "PARTIAL"]},
             keys=[Key("run_start", ("dataset_id", "source_id", "started_at"))], defaults={"status": "RUNNING"}),
    Contract("raw_artifacts", "artifact_id", ["artifact_uid", "dataset_id", "source_id", "artifact_type", "content_hash",
                                               "retrieved_at"],
             {"artifact_type": ["FILE", "URL", "API_PAYLOAD", "DB_SNAPSHOT", "ARCHIVE", "OTHER"]},
             {"artifact_uid": 36, "content_hash": 64},
             keys=[Key("artifact_uid", ("artifact_uid",)),
                   Key("run_content", ("run_id", "content_hash"), "run_id IS NOT NULL")]),
    Contract("market_prices_daily", "bar_id",
             ["instrument_id", "trade_date", "open", "high", "low", "close", "volume", "turnover", "volume_unit",
              "turnover_unit", "currency_code", "adjustment_type", "source_id", "ingest_run_id", "ingested_at"],
             {"volume_unit": ["LOTS", "SHARES", "CONTRACTS", "UNITS", "OTHER"],
              "turnover_unit": ["THOUSAND_CNY", "CNY", "USD", "HKD", "OTHER"],
              "adjustment_type": ["RAW", "FWD", "BWD", "NONE"]},
             keys=[Key("price_key", ("instrument_id", "trade_date", "adjustment_type", "source_id"))]),
    Contract("events", "event_id", ["event_uid", "fingerprint", "event_type", "title"],
             {"status": ["NEW", "CONFIRMED", "SUPERSEDED", "REJECTED"]}, {"event_uid": 36, "fingerprint": 64},
             keys=[Key("event_uid", ("event_uid",)), Key("fingerprint", ("fingerprint",))], defaults={"status": "NEW"}),
    Contract("event_entities", "event_entity_id", ["event_id", "entity_id", "role"], {"role": ROLES},
             keys=[Key("event_entity_role", ("event_id", "entity_id", "role"))]),
    Contract("event_instruments", "event_instrument_id", ["event_id", "instrument_id", "role"], {"role": ROLES},
             keys=[Key("event_instrument_role", ("event_id", "instrument_id", "role"))]),
    Contract("event_evidence", "evidence_id", ["evidence_uid", "event_id", "source_id", "evidence_key", "evidence_type",
                                                "detected_at", "content_hash"],
             {"evidence_type": ["HKEX_FILING", "SEC_FILING", "COMPANY_IR", "NEWS", "API_PAYLOAD", "MANUAL", "OTHER"]},
             {"evidence_uid": 36, "content_hash": 64},
             keys=[Key("evidence_uid", ("evidence_uid",)),
                   Key("event_source_key", ("event_id", "source_id", "evidence_key")),
                   Key("event_primary", ("event_id",), "is_primary")],
             defaults={"is_primary": False}),
    Contract("event_analysis", "analysis_id", ["analysis_uid", "event_id", "model_provider", "model_id",
                                                "prompt_version", "analysis_version"],
             lengths={"analysis_uid": 36}, ranges={"importance_score": (1, 5)},
             keys=[Key("analysis_uid", ("analysis_uid",)),
                   Key("analysis_version", ("event_id", "model_provider", "model_id", "prompt_version",
                                            "analysis_version"))]),
    Contract("accounts", "account_id", ["account_uid", "account_name", "account_type", "base_currency"],
             {"account_type": ["CASH", "MARGIN", "RETIREMENT", "PAPER", "OTHER"], "status": ["ACTIVE", "CLOSED"]},
             {"account_uid": 36}, keys=[Key("account_uid", ("account_uid",)), Key("account_name", ("account_name",))],
             defaults={"status": "ACTIVE"}),
    Contract("positions", "position_id", ["account_id", "instrument_uid", "quantity", "currency_code", "as_of_date"],
             {"status": ["OPEN", "CLOSED"]}, {"instrument_uid": 36},
             keys=[Key("open_position", ("account_id", "instrument_uid"), "status = 'OPEN'")],
             defaults={"status": "OPEN"}),
    Contract("watchlists", "watchlist_id", ["name"], keys=[Key("watchlist_name", ("name",))]),
    Contract("watchlist_items", "item_id", ["watchlist_id"], {"status": ["ACTIVE", "ARCHIVED"]},
             {"entity_uid": 36, "instrument_uid": 36}, exactly_one_of=[("entity_uid", "instrument_uid")],
             keys=[Key("list_entity", ("watchlist_id", "entity_uid"), "entity_uid IS NOT NULL"),
                   Key("list_instrument", ("watchlist_id", "instrument_uid"), "instrument_uid IS NOT NULL")],
             defaults={"status": "ACTIVE"}),
    Contract("investment_theses", "thesis_id", ["entity_uid", "title"],
             {"status": ["DRAFT", "ACTIVE", "INVALIDATED", "ARCHIVED"]}, {"entity_uid": 36},
             defaults={"status": "ACTIVE"}),
    Contract("event_thesis_analysis", "thesis_analysis_id",
             ["event_uid", "thesis_id", "impact_direction", "impact_severity", "model_provider", "model_id",
              "prompt_version", "analysis_version"],
             {"impact_direction": ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"]}, {"event_uid": 36},
             {"impact_severity": (1, 5)},
             keys=[Key("thesis_analysis_version", ("event_uid", "thesis_id", "analysis_version"))],
             defaults={"invalidate_triggered": False}),
    Contract("alerts", "alert_id", ["alert_uid", "alert_key", "alert_type"],
             {"status": ["PENDING", "SENT", "FAILED", "ACKED", "DISMISSED"]}, {"alert_uid": 36},
             keys=[Key("alert_uid", ("alert_uid",)), Key("alert_key", ("alert_key",))], defaults={"status": "PENDING"}),
]}


def row_contract(c: Contract, columns: list[str]) -> TableContract:
    """The row rules of a contract over the columns a frame actually has."""
    rules: list[RowRule] = []
    for col in c.required:
        rules.append(RowRule(f"{col}_required",
                             F.col(col).isNull() if col in columns else F.lit(True)))
    for col, values in c.enums.items():
        if col in columns:
            rules.append(RowRule(f"{col}_enum", F.coalesce(~F.col(col).isin(values), F.lit(False))))
    for col, n in c.lengths.items():
        if col in columns:
            rules.append(RowRule(f"{col}_length", F.coalesce(F.length(col) != n, F.lit(False))))
    for col, (lo, hi) in c.ranges.items():
        if col in columns:
            rules.append(RowRule(f"{col}_range", F.coalesce((F.col(col) < lo) | (F.col(col) > hi), F.lit(False))))
    for a, b in c.exactly_one_of:
        rules.append(RowRule(f"{a}_xor_{b}", F.col(a).isNull() == F.col(b).isNull()))
    return TableContract(c.table, c.row_id, rules)


def fill_defaults(df: DataFrame, c: Contract) -> DataFrame:
    """Add omitted columns with their declared defaults (present columns are kept as they are)."""
    for col, value in c.defaults.items():
        if col not in df.columns:
            df = df.withColumn(col, F.lit(value))
    return df


def audit_table(df: DataFrame, c: Contract) -> DataFrame:
    """Row-rule violations of a whole table: (table_name, row_id, rule)."""
    df = fill_defaults(df, c)
    return audit_rows(df, row_contract(c, df.columns))


def _key_frame(df: DataFrame, key: Key) -> DataFrame:
    return df.filter(F.expr(key.where)) if key.where else df


def audit_table_keys(df: DataFrame, c: Contract) -> DataFrame:
    """Unique-key collisions of a whole table, partial keys included."""
    df = fill_defaults(df, c)
    return audit_unique([UniqueKey(k.name, _key_frame(df, k), [F.col(x) for x in k.columns]) for k in c.keys])


def _key_claims(keys: list[Key]) -> Column:
    """The unique-key values that a row claims, as (rank of the key, value); a key with a NULL claims nothing."""
    claims = []
    for rank, key in enumerate(keys):
        applies = F.coalesce(F.expr(key.where), F.lit(False)) if key.where else F.lit(True)
        for x in key.columns:
            applies = applies & F.col(x).isNotNull()
        claims.append(F.when(applies, F.struct(F.lit(rank).alias("rank"), F.to_json(F.struct(*key.columns)).alias("value"))))
    return F.array_compact(F.array(*claims))


def first_come(claims: DataFrame) -> DataFrame:
    """The claims (place, rank, value) of all rows that are admitted when rows come in order of ``place``.

    A row is admitted unless it claims what an earlier admitted row holds. Each round admits
    the rows that are first in all they claim and turns away those they block, so a long
    chain of conflicts takes rounds, not a pass over one task.
    """
    checkpoint_root(claims.sparkSession)
    undecided = claims.checkpoint()
    admitted = undecided.limit(0)
    while undecided.take(1):
        first = undecided.groupBy("rank", "value").agg(F.min("place").alias("first"))
        winners = (undecided.join(first, ["rank", "value"]).groupBy("place").agg(F.bool_and(F.col("place") == F.col("first")).alias("won"))
                   .filter("won"))
        new = undecided.join(winners, "place", "left_semi").checkpoint()
        admitted = admitted.unionByName(new)
        decided = undecided.join(new.select("rank", "value"), ["rank", "value"], "left_semi").select("place").distinct()
        undecided = undecided.join(decided, "place", "left_anti").checkpoint()
    return admitted


def admit_batch(existing: DataFrame, batch: DataFrame, c: Contract, order: str) -> tuple[DataFrame, DataFrame]:
    """Split a batch into accepted and rejected rows, like a store that checks every row.

    Defaults are filled first. A row is rejected with the first broken row
    rule, else the first unique key it shares with a stored row, else the
    first key it shares with an admitted earlier row of the batch (by ``order``).
    """
    batch, existing = fill_defaults(batch, c), fill_defaults(existing, c)
    rules = row_contract(c, batch.columns)
    reason = F.try_element_at(F.array_compact(F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules.rules])), F.lit(1))
    rows = with_positions(batch.withColumn("__broken", reason), [F.col(order).asc_nulls_last()], position="__place", row_id="__row")
    claims = rows.filter(F.col("__broken").isNull()).select(F.col("__place").alias("place"), F.inline(_key_claims(c.keys)))
    stored = existing.select(F.inline(_key_claims(c.keys))).distinct()
    names = F.array(*[F.lit(k.name) for k in c.keys])

    def refused(blocked: DataFrame, why: str) -> DataFrame:
        return blocked.groupBy("place").agg(F.concat(F.element_at(names, F.min("rank") + 1), F.lit(why)).alias("__refused"))

    taken = refused(claims.join(stored, ["rank", "value"], "left_semi"), "_exists")
    free = claims.join(taken, "place", "left_anti")
    admitted = first_come(free)
    late = free.join(admitted.select("place").distinct(), "place", "left_anti")
    holders = admitted.withColumnRenamed("place", "holder")
    repeated = refused(late.join(holders, ["rank", "value"]).filter(F.col("holder") < F.col("place")), "_duplicate")
    judged = (rows.join(taken.unionByName(repeated), F.col("__place") == F.col("place"), "left")
              .withColumn("reason", F.coalesce("__broken", "__refused")))
    return (judged.filter(F.col("reason").isNull()).select(*batch.columns), judged.filter(F.col("reason").isNotNull()).select(*batch.columns, "reason"))
