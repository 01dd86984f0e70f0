"""Daily bar ingest as a restartable stream over landed reply files.

Each micro-batch decodes its replies, quarantines error replies, merges the
bars into the month-partitioned store (rewriting only the months it touches)
and upserts the fetch log. The store keeps
the (received_at, reply_id, item) of the bar that last wrote each key, so a
reply landing days late still replaces its key exactly as the batch job would,
and a file landed twice changes nothing. There is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators import bars as B
from barvault.plans.ingest import run_incremental_ingest, write_store
from barvault.session import fresh_folder
from barvault.sources.tables import BAR_REPLIES, read_table
from barvault.streaming.state import VersionedState


def landed_files(root: str, name: str) -> str:
    """Glob of every landed file of one table (a single file or many split files)."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def run_stream_bar_ingest(spark: SparkSession, landing: str, base_store: DataFrame, base_log: DataFrame,
                          target: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int = 1):
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    The store is partitioned by trade month. The first batch writes it from
    ``base_store`` inside its own attempt folder; every later batch rewrites only
    the months its replies touch. Applying a batch is idempotent and does not
    depend on order (each key keeps the reply order of the bar that wrote it),
    so a batch replayed after a crash, even one whose months were partly
    replaced, ends in the same store. The small fetch log is versioned per batch
    and every batch is recorded in the commit log after its writes.
    """
    state = VersionedState(spark, target)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        if state.committed(epoch_id):
            return
        attempt = state.new_attempt(epoch_id)
        state.write(attempt, "quarantine", B.failed_replies(batch))
        store_path = _store_path(state)
        if store_path is None:
            # First batch: the store is written inside this attempt's folder and only
            # becomes the store once the attempt is committed.
            store_path = f"{target}/{attempt}/daily_bars"
            write_store(B.apply_replies(base_store, B.decode_payloads(batch), with_lineage=True), store_path)
        else:
            run_incremental_ingest(spark, store_path, batch, f"{target}/{attempt}/staging")
        state.write(attempt, "store", spark.createDataFrame([(store_path,)], "path string"))
        # The log tells what all replies of a date brought, in whatever order they landed.
        fetched = f"{target}/fetched"
        new = B.fetched_codes(batch).withColumn("batch", F.lit(attempt))
        new.write.mode("append").partitionBy("batch").parquet(fetched)
        dates = new.select("trade_date").distinct()
        seen = (spark.read.schema(new.schema).parquet(fetched)
                .join(F.broadcast(state.attempts(attempt)), "batch", "left_semi").join(dates, "trade_date", "left_semi"))
        log = state.read("fetch_log", base_log)
        state.write(attempt, "fetch_log", B.fetch_log_update(log, seen))
        state.commit(epoch_id, attempt)

    writer = (spark.readStream.schema(BAR_REPLIES).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _store_path(state: VersionedState) -> str | None:
    """Path of the committed store, or None before the first committed batch."""
    rows = state.read("store")
    return None if rows is None else rows.first()["path"]


def current_store(spark: SparkSession, target: str, base_store: DataFrame) -> DataFrame:
    path = _store_path(VersionedState(spark, target))
    if path is None:
        return base_store.select(*B.BAR_COLUMNS)
    return spark.read.parquet(path).select(*B.BAR_COLUMNS)


def stream_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed reply file into the store and return the final store."""
    work = fresh_folder(spark, "stream-bars")
    base = read_table(spark, root, "daily_bars")
    q = run_stream_bar_ingest(spark, landed_files(root, "bar_replies"), base, read_table(spark, root, "fetch_log"),
                              f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return current_store(spark, f"{work}/state", base)
