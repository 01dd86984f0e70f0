"""Portfolio jobs: position sync, holdings, valuation, watchlists and identifier history.

``run_position_sync`` is the writing job: it reads broker exports landed in a
folder with a declared schema, quarantines rows with an invalid date, upserts
accounts by name and writes positions with at most one OPEN row per account
and instrument, keeping CLOSED rows as history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import portfolio as P
from barvault.operators import position_store as PS
from barvault.operators.bars import ingest_bars
from barvault.operators.ranking import with_positions
from barvault.session import fresh_folder
from barvault.sources.tables import BROKER_POSITIONS, Tables, read_table, table_path

DEFAULT_VALUATION_AS_OF = date(2026, 8, 21)


def run_position_sync(spark: SparkSession, landing: str, target: str,
                      existing_accounts: DataFrame | None = None, synced: DataFrame | None = None) -> dict[str, str]:
    """Write accounts and positions after the exports in ``landing``; ``synced`` are the positions of an earlier run."""
    exports = spark.read.schema(BROKER_POSITIONS).parquet(landing)
    paths = {n: f"{target}/{n}" for n in ("accounts", "positions", "quarantine")}
    P.quarantined_positions(exports).write.mode("errorifexists").parquet(paths["quarantine"])
    accounts = P.accounts(exports)
    if existing_accounts is not None:
        kept = existing_accounts.join(accounts.select("account_name"), "account_name", "left_anti")
        accounts = kept.unionByName(accounts.select(*kept.columns))
    accounts.write.mode("errorifexists").parquet(paths["accounts"])
    P.position_sync(exports, synced).write.mode("errorifexists").parquet(paths["positions"])
    return paths


def position_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run the sync over the export table and return the written positions."""
    paths = run_position_sync(spark, table_path(root, "broker_positions"), fresh_folder(spark, "position-sync"))
    return spark.read.parquet(paths["positions"])


def _open(spark: SparkSession, root: str) -> DataFrame:
    return P.open_positions(read_table(spark, root, "broker_positions"))


def holdings(spark: SparkSession, root: str) -> DataFrame:
    """Open positions with listing name, market identifier and cost value."""
    return P.holdings(_open(spark, root), read_table(spark, root, "stock_listings"))


def portfolio_valuation(spark: SparkSession, root: str, as_of: date = DEFAULT_VALUATION_AS_OF) -> DataFrame:
    """Per account: open positions valued at the latest close on or before ``as_of``."""
    t = Tables(spark, root)
    return P.portfolio_valuation(_open(spark, root), ingest_bars(t.daily_bars, t.bar_replies), as_of)


def expand_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """Each watchlist's distinct codes with first line, repeats and listing details."""
    t = Tables(spark, root)
    return P.expand_watchlists(t.watchlist_lines, t.stock_listings)


def resolve_position_codes(spark: SparkSession, root: str) -> DataFrame:
    """Which listing held each position code on its date, or why none did."""
    t = Tables(spark, root)
    return P.resolve_position_codes(t.broker_positions, t.stock_listings)


def replay_position_history(spark: SparkSession, root: str) -> DataFrame:
    """Every position change caused by replaying each account's exports in date order."""
    return P.replay_position_history(read_table(spark, root, "broker_positions"))


def revise_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Name history per listed code, revised type-2 from repeated listing rows."""
    return P.listing_identifier_history(read_table(spark, root, "stock_listings")).orderBy(
        F.col("ts_code"), F.col("valid_from"))


def run_position_store_merge(spark: SparkSession, stored: DataFrame, exports: DataFrame, identifiers: DataFrame, target: str) -> dict[str, str]:
    """Apply new broker exports to the stored positions and write the whole store below ``target``.

    Stored ids stay; opened positions get the next ones. Rows without a valid date or
    without an instrument are quarantined.
    """
    paths = {n: f"{target}/{n}" for n in ("positions", "quarantine")}
    staging = fresh_folder(spark, "resolved-exports")
    PS.resolved_exports(exports, identifiers).write.parquet(staging)
    rows = spark.read.parquet(staging)
    columns = ["account_name", "ts_code", "as_of_date", "quantity", "reason"]
    (P.quarantined_positions(exports).select(*columns)
     .unionByName(rows.filter(F.col("status") != "resolved").withColumn("reason", F.concat(F.lit("code_"), F.col("status"))).select(*columns))
     .write.parquet(paths["quarantine"]))
    merged_at = fresh_folder(spark, "merged-positions")
    PS.merge_positions(stored, rows).write.parquet(merged_at)
    merged = spark.read.parquet(merged_at)
    opened = with_positions(merged.filter(F.col("position_id").isNull()), [F.col(c).asc() for c in (*PS.HOLDING, "as_of_date")])
    last_id = stored.agg(F.max("position_id")).first()[0] or 0
    (merged.filter(F.col("position_id").isNotNull())
     .unionByName(opened.withColumn("position_id", F.col("position") + last_id + 1).select(*merged.columns))
     .write.parquet(paths["positions"]))
    return paths


def position_store_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions after every newer broker export; positions opened by this run have no stored id yet."""
    t = Tables(spark, root)
    paths = run_position_store_merge(spark, t.positions, t.broker_positions, t.instrument_identifiers, fresh_folder(spark, "position-store"))
    last_id = t.positions.select(F.max("position_id")).scalar()
    return spark.read.parquet(paths["positions"]).select(
        "account_name", "instrument_uid", F.when(F.col("position_id") <= last_id, F.col("position_id")).alias("position_id"),
        "quantity", "avg_cost", "currency_code", "as_of_date", "status")
