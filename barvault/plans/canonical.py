"""Writing jobs of the canonical price table and its surroundings.

``run_canonical_load`` applies landed replies to a store below ``target``. Every
table there is append-only and keyed, so a load that is run again, or split into
several, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import canonical as C
from barvault.session import fresh_folder
from barvault.sources.stores import append_missing, stored
from barvault.sources.tables import Tables

TABLES = ["data_sources", "datasets", "dataset_sources", "ingest_runs", "raw_artifacts", "quarantine", "market_prices_daily", "data_gaps"]


def _catalog(spark: SparkSession) -> dict[str, tuple[DataFrame, list[str]]]:
    """What a price refers to: its source, its dataset, and how the dataset ranks the source."""
    one = spark.range(1)
    source, dataset = F.lit(C.SOURCE_CODE).alias("source_code"), F.lit(C.DATASET_CODE).alias("dataset_code")
    return {
        "data_sources": (one.select(source, F.lit("Provider daily bar API").alias("source_name"), F.lit("MARKET_DATA").alias("source_type")), ["source_code"]),
        "datasets": (one.select(dataset, F.lit("A-share daily bars").alias("dataset_name"), F.lit("UPSERT").alias("write_mode")), ["dataset_code"]),
        "dataset_sources": (one.select(dataset, source, F.lit("PRIMARY").alias("role"), F.lit(1).alias("priority_rank")), ["dataset_code", "source_code"]),
    }


def current_prices(spark: SparkSession, path: str, months: list[str] | None = None, like: DataFrame | None = None) -> DataFrame:
    """The newest row of every price, read from the given trade months only."""
    rows = spark.read.parquet(path) if like is None else stored(spark, path, like)
    if months is not None:
        rows = rows.filter(F.col("trade_month").isin(months))
    return C.newest_prices(rows)


def run_canonical_load(spark: SparkSession, replies: DataFrame, identifiers: DataFrame, calendar: DataFrame, target: str) -> dict[str, str]:
    """Load landed replies into the canonical tables below ``target`` and return the tables' paths.

    Items are resolved once and staged. Only the trade months they touch are read from
    the price store. Gaps found by a load stay recorded when a later one fills them.
    """
    paths = {name: f"{target}/{name}" for name in TABLES}
    for name, (rows, key) in _catalog(spark).items():
        append_missing(spark, rows, paths[name], key)
    append_missing(spark, C.ingest_runs(replies), paths["ingest_runs"], ["run_id"])
    append_missing(spark, C.raw_artifacts(replies), paths["raw_artifacts"], ["raw_artifact_id"])
    staging = fresh_folder(spark, "checked-items")
    month = F.date_format("trade_date", "'m'yyyyMM")
    C.checked_items(replies, identifiers).withColumn("trade_month", month).write.parquet(staging)
    items = spark.read.parquet(staging)
    append_missing(spark, items.filter(F.col("reason").isNotNull()).select("reply_id", "item_pos", "ts_code", "trade_date_raw", "reason"),
                   paths["quarantine"], ["reply_id", "item_pos"])
    # At most one value per calendar month.
    loadable = items.filter(F.col("reason").isNull())
    months = [r["trade_month"] for r in loadable.select("trade_month").distinct().collect()]
    like = loadable.withColumn("price_id", F.lit("")).select("price_id", *C.PRICE_KEY, *C.ORDER, *C.PRICES, *C.LINEAGE, "trade_month")
    changes = C.price_changes(current_prices(spark, paths["market_prices_daily"], months, like), items)
    (changes.withColumn("trade_month", month).select(*like.columns)
     .repartition("trade_month", F.pmod(F.hash("instrument_uid"), F.lit(16)))
     .write.mode("append").partitionBy("trade_month").parquet(paths["market_prices_daily"]))
    gaps = C.instrument_gaps(current_prices(spark, paths["market_prices_daily"], None, like), spark.read.parquet(paths["ingest_runs"]), identifiers, calendar)
    append_missing(spark, gaps, paths["data_gaps"], ["instrument_uid", "gap_date"])
    return paths


def canonical_bar_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed reply into fresh canonical tables and return the prices."""
    t = Tables(spark, root)
    paths = run_canonical_load(spark, t.bar_replies, t.instrument_identifiers, t.trade_calendar, fresh_folder(spark, "canonical-load"))
    return C.as_canonical(current_prices(spark, paths["market_prices_daily"]))
