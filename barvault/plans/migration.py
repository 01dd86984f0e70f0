"""The gated legacy migration and its stage-by-stage views.

``run_legacy_migration`` is the whole job: preflight, freeze a write-once
snapshot, store its manifest, map identities, build runs, copy, reconcile.
After the freeze only the snapshot is read. Every gate is evaluated and
reported, even after an earlier one fails. Canonical tables are written only
when every gate passes, into a fresh version folder whose ``_COMMITTED``
marker is written last, so readers see all of the tables or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from barvault.operators import migration as MG
from barvault.operators import reconcile as R
from barvault.operators.migration import LEGACY_ZONE
from barvault.session import fresh_folder
from barvault.sources.tables import SCHEMAS, Tables, read_table, table_path

SOURCE_CODE = "LEGACY_DAILY_BARS"
DATASET_CODE = "CN_EQUITY_DAILY_BARS"
FROZEN = ["daily_bars", "fetch_log", "stock_listings"]
MANIFEST_FIELDS = ["row_count", "distinct_trade_dates", "distinct_ts_codes", "fetch_log_count",
                   "latest_fetch_time_raw", "ts_code_suffixes", "content_hash"]


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def source_health(spark: SparkSession, root: str) -> DataFrame:
    """Preflight of the legacy tables: missing required columns and rows read per table."""
    tables = {}
    for name in MG.REQUIRED_COLUMNS:
        try:
            tables[name] = spark.read.parquet(table_path(root, name))
        except AnalysisException:
            tables[name] = spark.createDataFrame([], "missing string")
    return MG.source_health(tables)


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One-row baseline of the bar store and fetch log: counts, suffixes and a content digest."""
    t = _t(spark, root)
    return MG.snapshot_manifest(t.daily_bars, t.fetch_log)


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows that make the identity mapping unsafe, each with its first failure."""
    return MG.validate_listings(read_table(spark, root, "stock_listings"))


def mapping_gate(spark: SparkSession, root: str) -> DataFrame:
    """Traded codes without a listing or with an unknown exchange suffix."""
    t = _t(spark, root)
    return MG.mapping_gate(t.daily_bars, t.stock_listings)


def map_symbols(spark: SparkSession, root: str) -> DataFrame:
    """One identity row per traded code with a single valid listing."""
    t = _t(spark, root)
    return MG.map_symbols(t.daily_bars, t.stock_listings)


def backfill_runs(spark: SparkSession, root: str) -> DataFrame:
    """One backfill run per fetch-log row with its UTC start time."""
    return MG.backfill_runs(read_table(spark, root, "fetch_log"))


def migrate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every legacy bar in canonical price form with the first reason that blocks its copy."""
    t = _t(spark, root)
    return MG.migrate_bars(t.daily_bars, MG.map_symbols(t.daily_bars, t.stock_listings), t.fetch_log)


def _copy(t: Tables) -> DataFrame:
    return R.canonical_copy(MG.migrate_bars(t.daily_bars, MG.map_symbols(t.daily_bars, t.stock_listings), t.fetch_log))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of store, copy and manifest, and repeated canonical keys."""
    t = _t(spark, root)
    return R.reconcile_counts(t.daily_bars, _copy(t), MG.snapshot_manifest(t.daily_bars, t.fetch_log))


def reconcile_sets(spark: SparkSession, root: str) -> DataFrame:
    """Trade-date and symbol sets and the mapping size, between store, copy and mapping."""
    t = _t(spark, root)
    # The checks look at the copy from several sides, so it is made once.
    staging = fresh_folder(spark, "copy")
    _copy(t).write.parquet(staging)
    return R.reconcile_sets(t.daily_bars, spark.read.parquet(staging), MG.map_symbols(t.daily_bars, t.stock_listings),
                            MG.snapshot_manifest(t.daily_bars, t.fetch_log))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised date: counts and volume/turnover sums of store and copy."""
    t = _t(spark, root)
    return R.reconcile_totals(t.daily_bars, _copy(t))


def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys that differ between the legacy store and the canonical copy."""
    t = _t(spark, root)
    return R.reconcile_rows(t.daily_bars, _copy(t))


def bootstrap_identities(spark: SparkSession, root: str) -> DataFrame:
    """Create identities for every mapped code, written once so the random UIDs are stable."""
    t = _t(spark, root)
    path = fresh_folder(spark, "identities")
    MG.bootstrap_identities(MG.map_symbols(t.daily_bars, t.stock_listings)).write.parquet(path)
    return spark.read.parquet(path)


def catalog_seeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Seed sources and datasets: the legacy store, the provider feed and every report source."""
    t = _t(spark, root)
    fixed = spark.createDataFrame(
        [(SOURCE_CODE, "Legacy daily bar store", "MARKET_DATA"),
         ("PROVIDER_DAILY", "Provider daily bar API", "MARKET_DATA")],
        "source_code string, source_name string, source_type string")
    from_reports = (t.event_reports.select("source_code").distinct()
                    .select("source_code", F.col("source_code").alias("source_name"),
                            F.lit("NEWS").alias("source_type")))
    from_replies = (t.bar_replies.select("api_name").distinct()
                    .select(F.concat(F.lit("PROVIDER_"), F.upper("api_name")).alias("source_code"),
                            F.col("api_name").alias("source_name"), F.lit("MARKET_DATA").alias("source_type")))
    sources = fixed.unionByName(from_reports).unionByName(from_replies)
    datasets = spark.createDataFrame(
        [(DATASET_CODE, "A-share daily bars", "PRICE_DAILY", "DAILY", "market_prices_daily", "UPSERT"),
         ("CORPORATE_EVENTS", "Corporate events", "EVENTS", "EVENT", "events", "APPEND")],
        "dataset_code string, dataset_name string, dataset_type string, granularity string, "
        "target_table string, write_mode string")
    links = spark.createDataFrame(
        [(DATASET_CODE, "PROVIDER_DAILY", "PRIMARY", 1), (DATASET_CODE, SOURCE_CODE, "ARCHIVE", 2)],
        "dataset_code string, source_code string, role string, priority_rank int")
    # One row per report source; every source of a dataset needs a rank of its own.
    rank = F.row_number().over(Window.partitionBy("dataset_code").orderBy("source_code"))
    report_links = (from_reports.select(F.lit("CORPORATE_EVENTS").alias("dataset_code"), "source_code", F.lit("FALLBACK").alias("role"))
                    .withColumn("priority_rank", rank))
    return {"data_sources": sources, "datasets": datasets, "dataset_sources": links.unionByName(report_links)}


def bootstrap_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap the catalog twice from the tables' seeds; the second run changes nothing."""
    seeds = catalog_seeds(spark, root)
    first = MG.bootstrap_catalog({}, seeds)
    second = MG.bootstrap_catalog(first, seeds)
    return (second["data_sources"].select(F.lit("data_source").alias("kind"), F.col("source_code").alias("code"),
                                          F.col("source_name").alias("name"), "id")
            .unionByName(second["datasets"].select(F.lit("dataset").alias("kind"), F.col("dataset_code").alias("code"),
                                                   F.col("dataset_name").alias("name"), "id"))
            .unionByName(second["dataset_sources"].select(
                F.lit("dataset_source").alias("kind"), F.concat_ws("/", "dataset_code", "source_code").alias("code"),
                F.col("role").alias("name"), "id")))


def _gate(name: str, violations) -> DataFrame:
    return violations.select(F.lit(name).alias("gate"), F.col("v").cast("long").alias("violations"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def freeze_snapshot(spark: SparkSession, root: str, snapshot: str) -> dict[str, str]:
    """Copy the bar store, fetch log and listings into a write-once folder and store their manifest there.

    The manifest also maps each raw trade date to its rows and its volume and turnover sums.
    """
    paths = {name: f"{snapshot}/{name}" for name in (*FROZEN, "manifest")}
    for name in FROZEN:
        read_table(spark, root, name).write.mode("errorifexists").parquet(paths[name])
    bars, log, _ = frozen_tables(spark, paths)
    by_date = MG.manifest_daily_map(bars).scalar()
    MG.snapshot_manifest(bars, log).withColumn("by_date", by_date).write.mode("errorifexists").parquet(paths["manifest"])
    return paths


def frozen_tables(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, ...]:
    """The frozen bars, fetch log and listings."""
    return tuple(spark.read.schema(SCHEMAS[name]).parquet(paths[name]) for name in FROZEN)


def stage_copy(spark: SparkSession, bars: DataFrame, log: DataFrame, listings: DataFrame, staging: str,
               zone: str) -> dict[str, DataFrame]:
    """Write the mapping, the runs and the candidate canonical copy once and read them back.

    Every gate and the final write read these staged tables, so the copy (the
    largest intermediate) is computed a single time.
    """
    mapping = MG.map_symbols(bars, listings)
    mapping.write.mode("errorifexists").parquet(f"{staging}/mapping")
    mapping = spark.read.parquet(f"{staging}/mapping")
    MG.backfill_runs(log, zone).write.mode("errorifexists").parquet(f"{staging}/runs")
    MG.migrate_bars(bars, mapping, log).write.mode("errorifexists").parquet(f"{staging}/migrated")
    return {"mapping": mapping, "runs": spark.read.parquet(f"{staging}/runs"),
            "migrated": spark.read.parquet(f"{staging}/migrated")}


def migration_gates(spark: SparkSession, bars: DataFrame, log: DataFrame, listings: DataFrame,
                    manifest: DataFrame, health: DataFrame, zone: str,
                    staged: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per gate with its violation count; all gates are evaluated."""
    snapshot_valid = _manifest_diff(manifest, MG.snapshot_manifest(bars, log))
    if staged is None:
        mapping = MG.map_symbols(bars, listings)
        staged = {"mapping": mapping, "runs": MG.backfill_runs(log, zone),
                  "migrated": MG.migrate_bars(bars, mapping, log)}
    mapping, runs, migrated = staged["mapping"], staged["runs"], staged["migrated"]
    copy = R.canonical_copy(migrated)
    bar_dates = bars.select("trade_date").distinct()
    no_log = bar_dates.join(log.select("trade_date"), "trade_date", "left_anti")
    gates = [
        _gate("source_health", health.agg(F.sum(F.size("missing_columns")).alias("v"))),
        _gate("snapshot_valid", snapshot_valid),
        _gate("listings_valid", _count(MG.validate_listings(listings))),
        _gate("mapping_complete", _count(MG.mapping_gate(bars, listings))),
        _gate("runs_complete", _count(runs.filter(F.col("error").isNotNull()).select("trade_date")
                                      .unionByName(no_log))),
        _gate("values_complete", _count(migrated.filter(F.col("blocked_reason").isin("bad_date", "null_measure")))),
        _gate("counts_match", _count(R.reconcile_counts(bars, copy, manifest).filter(~F.col("passed")))),
        _gate("sets_match", _count(R.reconcile_sets(bars, copy, mapping, manifest).filter(~F.col("passed")))),
        _gate("rows_match", _count(R.reconcile_rows(bars, copy))),
        _gate("totals_match", _count(R.reconcile_totals(bars, copy).filter(~F.col("passed")))),
    ]
    out = gates[0]
    for g in gates[1:]:
        out = out.unionByName(g)
    return out.select("gate", (F.col("violations") == 0).alias("passed"), "violations")


def _manifest_diff(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Number of manifest fields that differ between the stored and the recomputed manifest."""
    a = stored.select(F.struct(*MANIFEST_FIELDS).alias("m")).select(F.col("m")).scalar()
    diff = F.lit(0)
    for f in MANIFEST_FIELDS:
        diff = diff + F.when(F.col(f).eqNullSafe(a[f]), 0).otherwise(1)
    return recomputed.select(diff.alias("v"))


def write_canonical(spark: SparkSession, staged: dict[str, DataFrame], manifest: DataFrame, target: str) -> str:
    """Write identities, runs and prices with lineage to a fresh version folder, then commit it."""
    version = fresh_folder(spark, "canonical").rsplit("/", 1)[1]
    out = f"{target}/{version}"
    MG.bootstrap_identities(staged["mapping"]).write.parquet(f"{out}/identities")
    ids = spark.read.parquet(f"{out}/identities")
    ids.select("entity_uid", "entity_type", "canonical_name", "country_code").write.parquet(f"{out}/entities")
    ids.select("instrument_uid", "entity_uid", "instrument_type", "primary_symbol", "exchange_code", "currency_code",
               "listing_date").write.parquet(f"{out}/instruments")
    MG.identifiers(ids).write.parquet(f"{out}/instrument_identifiers")
    runs = staged["runs"].withColumn(
        "run_id", MG.run_id(F.col("trigger_type"), F.lit(SOURCE_CODE), F.col("trade_date")))
    runs.write.parquet(f"{out}/ingest_runs")
    artifact = manifest.select(snapshot_artifact(F.col("content_hash")).alias("a")).scalar()
    # Runs: one per trade date; identities: one per listed code. Both are far smaller than the
    # copy, and AQE turns the joins into broadcasts once their real sizes are known.
    prices = (R.canonical_copy(staged["migrated"])
              .join(runs.select(F.col("trade_date").alias("trade_date_raw"), "run_id"), "trade_date_raw", "inner")
              .join(ids.select("ts_code", "instrument_uid"), "ts_code", "inner")
              .withColumn("source_code", F.lit(SOURCE_CODE))
              .withColumn("raw_artifact_id", artifact)
              .drop("blocked_reason"))
    prices.repartition("trade_date").write.partitionBy("trade_date").parquet(f"{out}/market_prices_daily")
    spark.createDataFrame([(version,)], "version string").write.parquet(f"{out}/_COMMITTED")
    return out


def run_legacy_migration(spark: SparkSession, root: str, target: str, zone: str = LEGACY_ZONE) -> dict[str, str]:
    """Run the whole gated migration from the raw tables in ``root`` into ``target``."""
    health = source_health(spark, root)
    health.write.mode("errorifexists").parquet(f"{target}/preflight")
    health = spark.read.parquet(f"{target}/preflight")
    snap = freeze_snapshot(spark, root, f"{target}/snapshot")
    bars, log, listings = frozen_tables(spark, snap)
    manifest = spark.read.parquet(snap["manifest"])
    staged = stage_copy(spark, bars, log, listings, f"{target}/staging", zone)
    gates_path = f"{target}/gates"
    (migration_gates(spark, bars, log, listings, manifest, health, zone, staged)
     .write.mode("errorifexists").parquet(gates_path))
    paths = {"gates": gates_path, **snap}
    if spark.read.parquet(gates_path).filter(~F.col("passed")).take(1):
        return paths
    paths["canonical"] = write_canonical(spark, staged, manifest, f"{target}/canonical")
    return paths


def legacy_migration(spark: SparkSession, root: str) -> DataFrame:
    """Run the migration into a fresh folder and return its gate report."""
    paths = run_legacy_migration(spark, root, fresh_folder(spark, "migration"))
    return spark.read.parquet(paths["gates"])


def audit_stored_lineage(spark: SparkSession, canonical: str, snapshot: dict[str, str]) -> DataFrame:
    """Lineage checks over written canonical tables and the frozen snapshot that they came from.

    Every price's run, artifact and instrument exist, every instrument's entity exists,
    the time zone of every run was confirmed, and the snapshot still has the content
    that its manifest states.
    """
    prices, runs, instruments, entities = (spark.read.parquet(f"{canonical}/{n}") for n in ("market_prices_daily", "ingest_runs", "instruments", "entities"))
    bars, log, _ = frozen_tables(spark, snapshot)
    stated = spark.read.parquet(snapshot["manifest"]).select("content_hash").scalar()

    def check(name: str, bad: DataFrame) -> DataFrame:
        return bad.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("passed"))

    checks = [
        check("run_exists", prices.join(runs, "run_id", "left_anti")),
        check("artifact_exists", prices.filter(~F.col("raw_artifact_id").eqNullSafe(snapshot_artifact(stated)))),
        check("instrument_exists", prices.join(instruments, "instrument_uid", "left_anti")),
        check("entity_exists", instruments.join(entities, "entity_uid", "left_anti")),
        check("timezone_confirmed", runs.filter(F.col("error").isNotNull())),
        check("content_hash_matches", MG.snapshot_manifest(bars, log).filter(F.col("content_hash") != stated)),
    ]
    return reduce(DataFrame.unionByName, checks)


def snapshot_artifact(content_hash: Column) -> Column:
    """Id of a frozen snapshot as a raw artifact."""
    return F.sha2(F.concat_ws("|", F.lit("snapshot"), content_hash), 256)


def write_for_audit(spark: SparkSession, root: str, target: str) -> tuple[str, dict[str, str]]:
    """Copy the legacy store past its gates, so that lineage can be audited even where the migration would stop."""
    snap = freeze_snapshot(spark, root, f"{target}/snapshot")
    staged = stage_copy(spark, *frozen_tables(spark, snap), f"{target}/staging", LEGACY_ZONE)
    return write_canonical(spark, staged, spark.read.parquet(snap["manifest"]), f"{target}/canonical"), snap


def audit_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage audit of the canonical prices that a migration of these tables writes."""
    return audit_stored_lineage(spark, *write_for_audit(spark, root, fresh_folder(spark, "lineage")))
