"""Provider bars as canonical prices: one price per instrument and trade date, with its lineage.

The price store is append-only. A load adds a row only where it changes the newest
one, and the row of an updated price carries on its id, so the current table is the
newest row per key and replaying a load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.codes import clean_code, code_suffix, suffix_exchange
from barvault.functions.dates import parse_date
from barvault.operators.bars import decode_items, reply_trade_date, successful_replies
from barvault.operators.identities import resolve_instruments
from barvault.operators.monitoring import reply_content_hash

SOURCE_CODE, DATASET_CODE = "PROVIDER_DAILY", "CN_EQUITY_DAILY_BARS"
MEASURES = ["open", "high", "low", "close", "vol", "amount"]
PRICE_KEY = ["instrument_uid", "trade_date"]
ORDER = ["received_at", "reply_id", "item_pos"]
PRICES = ["open", "high", "low", "close", "volume", "turnover"]
LINEAGE = ["source_code", "run_id", "raw_artifact_id"]


def artifact_id(reply_id: Column) -> Column:
    return F.xxhash64(F.lit(SOURCE_CODE), reply_id)


def run_of(trade_date: Column) -> Column:
    """Id of the ingest run that fetched a trade date (as the provider was asked for it)."""
    return F.xxhash64(F.lit(DATASET_CODE), F.lit(SOURCE_CODE), trade_date)


def checked_items(replies: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Every item of the successful replies with its instrument, its lineage and, if it can't be loaded, the reason."""
    asked = successful_replies(replies).select("reply_id", reply_trade_date(F.col("params")).alias("asked_date"))
    items = (decode_items(replies, MEASURES).withColumnRenamed("trade_date", "trade_date_raw")
             .withColumns({"ts_code": clean_code(F.col("ts_code")), "trade_date": parse_date(F.col("trade_date_raw"))}))
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    reason = (F.when(F.col("trade_date").isNull(), "bad_date").when(F.col("status") != "resolved", F.concat(F.lit("code_"), F.col("status")))
              .when(~complete, "missing_measure"))
    return (resolve_instruments(items, identifiers, "trade_date").join(asked, "reply_id")
            .select(*PRICE_KEY, "ts_code", "trade_date_raw", *ORDER, "open", "high", "low", "close", F.col("vol").alias("volume"),
                    F.col("amount").alias("turnover"), F.lit(SOURCE_CODE).alias("source_code"), run_of(F.col("asked_date")).alias("run_id"),
                    artifact_id(F.col("reply_id")).alias("raw_artifact_id"), reason.alias("reason")))


def newest_prices(rows: DataFrame) -> DataFrame:
    """The last loaded price per instrument and trade date, with the id that its key was first given."""
    return (rows.groupBy(*PRICE_KEY).agg(F.max(F.struct(*ORDER, *PRICES, *LINEAGE)).alias("v"), F.max("price_id").alias("price_id"))
            .select("price_id", *PRICE_KEY, "v.*"))


def price_changes(current: DataFrame, items: DataFrame) -> DataFrame:
    """Rows to append: the newest loadable item of each key, where it is newer than the current price."""
    batch = newest_prices(items.filter(F.col("reason").isNull()).withColumn("price_id", F.lit(None).cast("string")))
    known = current.select(*PRICE_KEY, F.struct(*ORDER).alias("at"), F.col("price_id").alias("own_id"))
    return (batch.join(known, PRICE_KEY, "left").filter(F.col("at").isNull() | (F.struct(*ORDER) > F.col("at")))
            .withColumn("price_id", F.coalesce("own_id", F.expr("uuid()"))).drop("own_id", "at"))


def as_canonical(prices: DataFrame) -> DataFrame:
    """Prices with the provider's units: lots, thousands of yuan, unadjusted."""
    return prices.select(*PRICE_KEY, "open", "high", "low", "close", "volume", F.lit("LOTS").alias("volume_unit"), "turnover",
                         F.lit("THOUSAND_CNY").alias("turnover_unit"), F.lit("CNY").alias("currency_code"),
                         F.lit("RAW").alias("adjustment_type"), "reply_id")


def ingest_runs(replies: DataFrame) -> DataFrame:
    """One run per fetched trade date, started when its first reply came."""
    return (successful_replies(replies).groupBy(reply_trade_date(F.col("params")).alias("trade_date"))
            .agg(F.min("received_at").alias("started_at"), F.count(F.lit(1)).alias("replies"))
            .select(run_of(F.col("trade_date")).alias("run_id"), F.lit(DATASET_CODE).alias("dataset_code"), F.lit(SOURCE_CODE).alias("source_code"),
                    "trade_date", "started_at", "replies"))


def raw_artifacts(replies: DataFrame) -> DataFrame:
    """One artifact per successful reply file, with the hash of its content."""
    return reply_content_hash(successful_replies(replies)).select(
        artifact_id(F.col("reply_id")).alias("raw_artifact_id"), "reply_id", run_of(reply_trade_date(F.col("params"))).alias("run_id"),
        "content_hash", "received_at")


def instrument_gaps(prices: DataFrame, runs: DataFrame, identifiers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days on which a listed instrument has no price although its exchange was open.

    Days run from the first to the last fetched trade date. An instrument is expected
    while it holds an exchange symbol and is listed, its last listed day included.
    """
    fetched = runs.select(parse_date(F.col("trade_date")).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    day = parse_date(F.col("cal_date"))
    # The calendar has one row per exchange and day and doesn't grow with the prices.
    open_days = F.broadcast(calendar.filter(F.col("is_open") == 1).select("exchange", day.alias("gap_date")).distinct()
                            .filter((F.col("gap_date") >= fetched.select("lo").scalar()) & (F.col("gap_date") <= fetched.select("hi").scalar())))
    listed = (identifiers.filter(F.col("identifier_type") == "EXCHANGE_SYMBOL")
              .select("instrument_uid", suffix_exchange(code_suffix(clean_code(F.col("identifier")))).alias("exchange"),
                      F.greatest("valid_from", "listing_date").alias("since"), F.least("valid_to", "delisting_date").alias("until")).distinct())
    expected = (listed.join(open_days, "exchange").filter((F.col("gap_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("gap_date") <= F.col("until"))))
                .select("instrument_uid", "gap_date").distinct())
    return (expected.join(prices.select("instrument_uid", F.col("trade_date").alias("gap_date")), ["instrument_uid", "gap_date"], "left_anti")
            .withColumn("status", F.lit("OPEN")))


def rollback_runs(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored price rows without those that the chosen runs wrote; earlier versions of their prices come back."""
    return prices.join(runs.select("run_id").distinct(), "run_id", "left_anti")


def trace_lineage(prices: DataFrame, runs: DataFrame, sources: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Each price with its run, source and raw artifact; a dangling reference leaves NULLs, not a gap."""
    return (prices.select("price_id", *PRICE_KEY, *LINEAGE)
            .join(runs.select("run_id", "dataset_code", F.col("trade_date").alias("fetched_date"), "started_at"), "run_id", "left")
            .join(sources.select("source_code", "source_name"), "source_code", "left")
            .join(artifacts.select("raw_artifact_id", "content_hash", "received_at"), "raw_artifact_id", "left"))
