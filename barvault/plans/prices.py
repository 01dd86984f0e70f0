"""Canonical price views and feed-monitoring jobs.

``run_archive_prices`` is the writing job for the two storage tiers: older
history goes to an archive partitioned by month (bars already archived are
never rewritten from the hot tier), the rest to the hot tier, and one
read-back view serves both.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barvault.operators import adjustment as ADJ
from barvault.operators import monitoring as M
from barvault.operators import prices as PR
from barvault.operators.bars import BAR_KEY, canonical_bars, decode_payloads, failed_replies, ingest_bars
from barvault.operators.indicators import technical_indicators as indicators_of
from barvault.operators.migration import map_symbols
from barvault.session import checkpoint_root, fresh_folder
from barvault.sources.tables import Tables, read_table

DEFAULT_ARCHIVE_CUTOFF = date(2026, 1, 1)
DEFAULT_STATUS_AS_OF = datetime(2026, 8, 24, 0, 0, 0, tzinfo=timezone.utc)


def select_best_source(spark: SparkSession, root: str) -> DataFrame:
    """One bar per code and normalised date, the provider feed before the legacy store."""
    t = Tables(spark, root)
    return PR.select_best_source(t.bar_replies, t.daily_bars)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """Canonical prices keyed by code, date, adjustment and source after applying the feed."""
    t = Tables(spark, root)
    return PR.upsert_prices(PR.legacy_prices(t.daily_bars), PR.feed_batch(t.bar_replies))


def run_archive_prices(spark: SparkSession, store: DataFrame, target: str, cutoff: date) -> dict[str, str]:
    """Add bars before ``cutoff`` to the archive below ``target`` and write all others to a new hot tier.

    Archived bars are never rewritten: a later run, with any cutoff, adds only
    the codes and dates that the archive lacks. The hot tier holds what the archive
    does not, bars corrected since they were archived included.
    """
    paths = {"archive": f"{target}/archive", "hot": f"{target}/hot-{uuid.uuid4().hex[:12]}"}
    new, _ = PR.split_tiers(store, cutoff)
    try:
        new = _not_in(new, spark.read.schema(new.schema).parquet(paths["archive"]), BAR_KEY)
    except AnalysisException:  # no archive yet
        pass
    new.write.mode("append").partitionBy("month").parquet(paths["archive"])
    _not_in(store, spark.read.schema(new.schema).parquet(paths["archive"]), store.columns).write.parquet(paths["hot"])
    return paths


def _not_in(bars: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """The bars that ``other`` lacks, compared by ``columns`` with NULL equal to NULL."""
    held = other.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return bars.join(held, same, "left_anti")


def read_tiers(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    hot = spark.read.parquet(paths["hot"])
    archive = spark.read.schema(hot.schema).parquet(paths["archive"]).select(*hot.columns)
    return archive, hot


def read_both_tiers(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One read-back view over both tiers; a corrected bar in the hot tier hides its archived version."""
    archive, hot = read_tiers(spark, paths)
    return _not_in(archive, hot, BAR_KEY).unionByName(hot)


def archive_prices(spark: SparkSession, root: str, cutoff: date = DEFAULT_ARCHIVE_CUTOFF) -> DataFrame:
    """Archive older history by month, keep the rest hot, and report both tiers read back."""
    t = Tables(spark, root)
    paths = run_archive_prices(spark, ingest_bars(t.daily_bars, t.bar_replies), fresh_folder(spark, "archive"), cutoff)
    archive, hot = read_tiers(spark, paths)
    return PR.tier_report(archive, hot)


def dual_write_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per trade date held by both: the legacy store against the provider feed."""
    t = Tables(spark, root)
    return PR.dual_write_compare(t.daily_bars, t.bar_replies)


def _gaps(t: Tables) -> DataFrame:
    return M.detect_gaps(t.daily_bars, map_symbols(t.daily_bars, t.stock_listings), t.trade_calendar)


def detect_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing bars of mapped codes on open days of their exchange, as OPEN gaps."""
    return _gaps(Tables(spark, root))


def dual_write_gate(spark: SparkSession, root: str, sign_offs: bool = True) -> DataFrame:
    """The retirement decision; the per-day comparison (one row per trade date) is
    checkpointed once so the gate's bounds and counts do not recompute it."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    compare = PR.dual_write_compare(t.daily_bars, t.bar_replies).checkpoint()
    return M.dual_write_gate(compare, _gaps(t), sign_offs)


def ingest_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_STATUS_AS_OF) -> DataFrame:
    """Feed health per API as of a time: successes, failures, staleness, dates and open gaps."""
    t = Tables(spark, root)
    return M.ingest_status(t.bar_replies, _gaps(t), as_of)


def register_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Each landed reply as a raw artifact with a content hash and within-run duplicates rejected."""
    return M.register_artifacts(read_table(spark, root, "bar_replies"))


def run_gap_resolution(spark: SparkSession, gaps: DataFrame, replies: DataFrame, target: str) -> str:
    """Write the whole gap table with every open gap closed that a later reply filled, and how."""
    path = f"{target}/data_gaps"
    closed = F.col("resolved_at").isNotNull()
    (M.resolve_gaps(gaps, decode_payloads(replies))
     .withColumn("resolution", F.when(closed, F.concat(F.lit("delivered by reply "), F.col("reply_id").cast("string"))).otherwise(F.col("resolution")))
     .withColumn("updated_at", F.when(closed, F.col("resolved_at")).otherwise(F.col("updated_at")))
     .write.parquet(path))
    return path


def gap_resolution(spark: SparkSession, root: str) -> DataFrame:
    """All recorded gaps after closing those that a later reply delivered."""
    t = Tables(spark, root)
    path = run_gap_resolution(spark, t.data_gaps, t.bar_replies, fresh_folder(spark, "gaps"))
    return spark.read.parquet(path).select("gap_id", "ts_code", "gap_date", "status", "resolved_at", "reply_id")


def run_price_adjustment(spark: SparkSession, bars: DataFrame, factor_replies: DataFrame, target: str) -> dict[str, str]:
    """Write the adjusted series of canonical bars, the bars without a usable factor, and the failed factor replies."""
    paths = {n: f"{target}/{n}" for n in ("adjusted_prices", "without_factor", "quarantine")}
    failed_replies(factor_replies).write.parquet(paths["quarantine"])
    staging = fresh_folder(spark, "factored-bars")
    ADJ.with_factors(bars, ADJ.latest_factors(factor_replies)).write.parquet(staging)
    factored = spark.read.parquet(staging)
    factored.filter(F.col("factor").isNull()).select("ts_code", "trade_date").write.parquet(paths["without_factor"])
    ADJ.adjust_prices(factored).write.partitionBy("adjustment_type").parquet(paths["adjusted_prices"])
    return paths


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Forward- and backward-adjusted prices of the ingested bar store."""
    t = Tables(spark, root)
    bars = canonical_bars(ingest_bars(t.daily_bars, t.bar_replies))
    paths = run_price_adjustment(spark, bars, t.factor_replies, fresh_folder(spark, "adjustment"))
    return spark.read.parquet(paths["adjusted_prices"]).select("ts_code", "trade_date", "adjustment_type", *ADJ.PRICES)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Standard indicators per code and day over forward-adjusted prices."""
    return indicators_of(adjusted_prices(spark, root).filter(F.col("adjustment_type") == "FWD"))
