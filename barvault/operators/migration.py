"""Gated move of the legacy bar store into canonical prices.

Stages: preflight (``source_health``), baseline (``snapshot_manifest``),
identity mapping (``validate_listings``, ``mapping_gate``, ``map_symbols``),
runs (``backfill_runs``), copy (``migrate_bars``) and identity bootstrap.
Every stage is a lazy DataFrame; the job in ``barvault.plans.migration``
decides when to act and write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.functions.codes import SUFFIX_MIC, code_symbol, code_suffix, last_segment, suffix_mic
from barvault.functions.dates import date_error, parse_date, strip_space
from barvault.functions.instants import with_instant

LEGACY_ZONE = "Asia/Shanghai"

REQUIRED_COLUMNS = {
    "daily_bars": ["ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "change",
                   "pct_chg", "vol", "amount"],
    "fetch_log": ["trade_date", "fetched_at", "rows", "note"],
}

PRICE_NOT_NULL = ["open", "high", "low", "close", "vol", "amount"]


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_space(c) == "")


def source_health(tables: dict[str, DataFrame], required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Per table: required columns that are absent (sorted), rows read in full, healthy flag."""
    frames = []
    for name, cols in required.items():
        df = tables[name]
        missing = sorted(c for c in cols if c not in df.columns)
        missing_col = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
        # Counting each column makes the scan read it; the greatest of all counts is the number of rows.
        read = [F.count(c) for c in cols if c in df.columns]
        frames.append(df.agg(F.greatest(F.count(F.lit(1)), F.lit(0), *read).alias("row_count")).select(
            F.lit(name).alias("table_name"), missing_col.alias("missing_columns"),
            F.col("row_count").cast("long").alias("row_count"), F.lit(not missing).alias("healthy")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_digest_parts(df: DataFrame) -> list[Column]:
    """Four 60-bit slices of each row's SHA-256, to be summed into an order-free digest."""
    h = F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(df.columns)])), 256)
    return [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]


def content_digest(df: DataFrame, label: str) -> Column:
    """Aggregate expression: a digest of the row multiset, independent of order and file split.

    Each row is hashed; the slices are summed (a commutative combine that Spark
    computes partially on every partition), then the sums are hashed again.
    """
    parts = row_digest_parts(df)
    return F.sha2(F.concat_ws("|", F.lit(label), F.count(F.lit(1)).cast("string"),
                              *[F.sum(p).cast("string") for p in parts]), 256)


def snapshot_manifest(bars: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One-row baseline of a frozen bar store and its fetch log."""
    log_count = fetch_log.select(F.count(F.lit(1))).scalar()
    latest_fetch = fetch_log.select(F.max("fetched_at")).scalar()
    log_hash = fetch_log.select(content_digest(fetch_log, "fetch_log")).scalar()
    agg = bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("trade_date").alias("distinct_trade_dates"),
        F.count_distinct("ts_code").alias("distinct_ts_codes"),
        F.sort_array(F.collect_set(code_suffix(F.col("ts_code")))).alias("ts_code_suffixes"),
        content_digest(bars, "daily_bars").alias("bars_hash"),
    )
    return agg.select(
        F.col("row_count").cast("long"), F.col("distinct_trade_dates").cast("long"),
        F.col("distinct_ts_codes").cast("long"), log_count.cast("long").alias("fetch_log_count"),
        latest_fetch.alias("latest_fetch_time_raw"), "ts_code_suffixes",
        F.sha2(F.concat_ws("|", F.col("bars_hash"), log_hash), 256).alias("content_hash"))


def manifest_daily(bars: DataFrame) -> DataFrame:
    """Per raw trade date: row count, volume and turnover sums (the manifest's per-date part)."""
    return bars.groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("vol").alias("vol"),
        F.sum("amount").alias("amount"))


def manifest_daily_map(bars: DataFrame) -> DataFrame:
    """The per-date part as one map keyed by raw date (one entry per trade date)."""
    return manifest_daily(bars).agg(F.map_from_entries(F.collect_list(F.struct(
        "trade_date", F.struct("rows", "vol", "amount")))).alias("by_date"))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Every listing row that would make the identity mapping unsafe, with its first failure."""
    dup = F.count(F.lit(1)).over(Window.partitionBy("ts_code")) > 1
    reason = (F.when(_blank(F.col("ts_code")), F.lit("blank_code"))
              .when(_blank(F.col("name")), F.lit("blank_name"))
              .when(_blank(F.col("list_date")), F.lit("blank_date"))
              .when(date_error(F.col("list_date")).isNotNull(), F.lit("invalid_date"))
              .when(dup, F.lit("duplicate_code")))
    return (listings.select("ts_code", "name", "list_date", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def mapping_gate(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Traded codes without a listing, or with an exchange suffix other than SH, SZ or BJ."""
    codes = bars.select("ts_code").distinct()
    listed = listings.select("ts_code").distinct().withColumn("listed", F.lit(True))
    reason = (F.when(F.col("listed").isNull(), F.lit("no_listing"))
              .when(~last_segment(F.col("ts_code")).isin(list(SUFFIX_MIC)), F.lit("unknown_suffix")))
    return (codes.join(listed, "ts_code", "left").select("ts_code", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def map_symbols(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """One identity row per traded code that passes the gate and has one valid listing."""
    codes = bars.select("ts_code").distinct()
    sole = (listings.groupBy("ts_code").agg(F.count(F.lit(1)).alias("n"),
                                            F.first("name").alias("name"),
                                            F.first("list_date").alias("list_date_raw"))
            .filter(F.col("n") == 1))
    valid = sole.filter(~_blank(F.col("ts_code")) & ~_blank(F.col("name")) & ~_blank(F.col("list_date_raw"))
                        & date_error(F.col("list_date_raw")).isNull())
    mic = suffix_mic(last_segment(F.col("ts_code")))
    return (codes.join(valid, "ts_code", "inner")
            .filter(mic.isNotNull())
            .select("ts_code", code_symbol(F.col("ts_code")).alias("symbol"), mic.alias("mic"), "name",
                    parse_date(F.col("list_date_raw")).alias("list_date"), "list_date_raw"))


def backfill_runs(fetch_log: DataFrame, zone: str = LEGACY_ZONE) -> DataFrame:
    """One BACKFILL/SUCCESS run per fetch-log row, started at the fetch time read in ``zone``."""
    staged = with_instant(fetch_log, "fetched_at", F.lit(zone), "started_at", "error")
    return staged.select(
        "trade_date", F.lit("BACKFILL").alias("trigger_type"), F.lit("SUCCESS").alias("status"), "started_at",
        F.col("fetched_at").alias("started_at_raw"), F.col("rows").cast("long").alias("rows_loaded"), "error")


def run_id(trigger: Column, source_code: Column, trade_date: Column) -> Column:
    """A local run id derived from the run's business key (audited for collisions)."""
    return F.xxhash64(trigger, source_code, trade_date)


def migrate_bars(bars: DataFrame, mapping: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Each legacy bar in canonical price form, with the first reason that blocks its copy."""
    # One fetch-log row per trade date: bounded by the calendar, so broadcast is safe.
    runs = F.broadcast(fetch_log.select(F.col("trade_date").alias("trade_date_raw"),
                                        F.lit(True).alias("has_run")).distinct())
    mapped = mapping.select("ts_code", F.lit(True).alias("mapped"))
    d = parse_date(F.col("trade_date_raw"))
    null_measure = F.lit(False)
    for m in PRICE_NOT_NULL:
        null_measure = null_measure | F.col(m).isNull()
    blocked = (F.when(F.col("mapped").isNull(), F.lit("unmapped"))
               .when(d.isNull(), F.lit("bad_date"))
               .when(F.col("has_run").isNull(), F.lit("no_run"))
               .when(null_measure, F.lit("null_measure")))
    return (bars.withColumnRenamed("trade_date", "trade_date_raw")
            .join(mapped, "ts_code", "left")
            .join(runs, "trade_date_raw", "left")
            .select("ts_code", "trade_date_raw", d.alias("trade_date"), "open", "high", "low", "close",
                    F.col("vol").alias("volume"), F.lit("LOTS").alias("volume_unit"),
                    F.col("amount").alias("turnover"), F.lit("THOUSAND_CNY").alias("turnover_unit"),
                    F.lit("CNY").alias("currency_code"), F.lit("RAW").alias("adjustment_type"),
                    blocked.alias("blocked_reason")))


def bootstrap_identities(mapping: DataFrame, known_codes: DataFrame | None = None,
                         provider: str = "LEGACY_DAILY") -> DataFrame:
    """New entity and instrument identities for mapped codes not yet known.

    UIDs come from ``uuid()`` and are random, never a hash of the code, so the
    result must be written once and read back before anything joins to it.
    One row per new code; ``identifiers`` below expands it to identifier rows.
    """
    todo = mapping
    if known_codes is not None:
        todo = mapping.join(known_codes.select("ts_code").distinct(), "ts_code", "left_anti")
    return todo.select(
        "ts_code",
        F.expr("uuid()").alias("entity_uid"), F.lit("COMPANY").alias("entity_type"),
        F.col("name").alias("canonical_name"), F.lit("CN").alias("country_code"),
        F.expr("uuid()").alias("instrument_uid"), F.lit("EQUITY").alias("instrument_type"),
        F.col("symbol").alias("primary_symbol"), F.col("mic").alias("exchange_code"),
        F.lit("CNY").alias("currency_code"), F.col("list_date").alias("listing_date"),
        F.lit(provider).alias("provider"))


def identifiers(identities: DataFrame) -> DataFrame:
    """Current identifier rows: the primary exchange symbol and a standard ticker."""
    return identities.select(
        "instrument_uid", "provider", "listing_date",
        F.inline(F.array(
            F.struct(F.lit("EXCHANGE_SYMBOL").alias("identifier_type"), F.col("ts_code").alias("identifier"),
                     F.lit(True).alias("is_primary")),
            F.struct(F.lit("TICKER").alias("identifier_type"), F.col("primary_symbol").alias("identifier"),
                     F.lit(False).alias("is_primary"))))
    ).select("instrument_uid", "provider", "identifier_type", "identifier",
             F.col("listing_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "is_primary")


def bootstrap_catalog(existing: dict[str, DataFrame], seeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Insert seed sources, datasets and source priorities that are missing; a rerun changes nothing.

    Each table is matched on its business key; ids derive from that key.
    """
    keys = {"data_sources": ["source_code"], "datasets": ["dataset_code"],
            "dataset_sources": ["dataset_code", "source_code"]}
    out = {}
    for table, key in keys.items():
        seed = seeds[table].dropDuplicates(key)
        current = existing.get(table)
        if current is None:
            out[table] = seed.withColumn("id", F.xxhash64(*[F.col(k) for k in key]))
            continue
        new = seed.join(current.select(*key), key, "left_anti").withColumn(
            "id", F.xxhash64(*[F.col(k) for k in key]))
        out[table] = current.unionByName(new.select(*current.columns))
    return out
