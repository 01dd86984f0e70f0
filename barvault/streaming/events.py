"""Event deduplication as a stream across batches, with the stored tables as the state.

Fingerprints are unique forever, so there is no watermark and nothing is
forgotten. Each micro-batch appends the ids of its usable reports to a report
index, so that a report seen twice changes nothing, and what the new ones tell of
their events, evidence and subjects to those tables. Readers merge the parts of
all batches by key: first reports by minimum, counts by sum. An event already
stored keeps its ``event_uid``; its first report is the earliest over everything seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barvault.operators import events as E
from barvault.session import fresh_folder
from barvault.sources.tables import EVENT_REPORTS
from barvault.streaming.bars import landed_files
from barvault.streaming.state import VersionedState

# How each table is made from a batch's new reports, and read from the parts of all batches.
TABLES = {
    "events": (E.event_parts, E.events_from_parts),
    "evidence": (E.evidence_parts, E.evidence_from_parts),
    "subjects": (E.subjects_from_usable, E.subjects_from_parts),
}

# One row per usable report of a batch; ``repeated`` where its id came before, in this batch or an earlier one.
INDEX = "report_id long, row long, repeated boolean"


def _with_repeats(state: VersionedState, ids: DataFrame) -> DataFrame:
    """The ``report_id`` and ``row`` of a batch's reports, and whether they repeat a report."""
    copies = Window.partitionBy("report_id").orderBy("row")
    ids = ids.withColumn("repeated", F.row_number().over(copies) > 1)
    if state.latest_attempt() is None:
        return ids
    span = ids.agg(F.min("report_id").alias("low"), F.max("report_id").alias("high")).first()
    # Parts written before ``repeated`` was stored hold each report once.
    seen = (state.parts("report_index", INDEX).filter(F.col("report_id").between(span["low"], span["high"]))
            .filter(~F.coalesce("repeated", F.lit(False))).select("report_id", F.lit(True).alias("seen")))
    return ids.join(seen, "report_id", "left").select("report_id", "row", (F.col("repeated") | F.col("seen").isNotNull()).alias("repeated"))


def merge_report_batch(state: VersionedState, batch: DataFrame, epoch_id: int) -> None:
    """Merge one micro-batch of reports into the stored events, evidence and subjects.

    The batch is parsed once (the facts that the tables need are written to the
    attempt folder, unusable reports apart, and read back). All tables are append-only, so a batch costs as much as its own
    reports; of earlier ones only the ids within the batch's range are read, to
    leave out reports seen before. Only ids are shuffled to find repeats, not whole
    reports. Parts count once their attempt is committed, so a batch replayed after
    a crash ends in the same tables.
    """
    spark = state.spark
    attempt = state.new_attempt(epoch_id)
    base = f"{state.root}/{attempt}"
    # Texts are kept of usable reports only, and raw times of the others.
    kept = {c: F.when(F.col("usable"), F.col(c)) for c in ("title", "summary", "url")}
    kept |= {c: F.when(~F.col("usable"), F.col(c)) for c in ("event_time", "event_timezone")}
    facts = E.with_facts(batch).drop("event_type", "published_at").withColumns({**kept, "row": F.monotonically_increasing_id()})
    facts.write.mode("errorifexists").partitionBy("usable").parquet(f"{base}/batch_facts")
    facts = spark.read.schema(facts.schema).parquet(f"{base}/batch_facts")
    quarantine = facts.filter(~F.col("usable")).select(
        "report_id", "source_code", "event_time", "event_timezone", "quarantine_reason")
    state.write(attempt, "quarantine", quarantine)
    usable = facts.filter("usable")
    state.append(attempt, "report_index", _with_repeats(state, usable.select("report_id", "row")))
    index = spark.read.schema(INDEX).parquet(state.part_path(attempt, "report_index"))
    # Written by themselves, so that the join below is planned by their own size: mostly there are none.
    state.write(attempt, "repeats", index.filter("repeated").select("row"))
    new = usable.join(spark.read.schema("row long").parquet(f"{base}/repeats"), "row", "left_anti")
    for table, (parts, _) in TABLES.items():
        state.append(attempt, table, parts(new))
    state.commit(epoch_id, attempt)


def run_stream_event_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            max_bytes_per_trigger: int = 256 * 2**20):
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    A micro-batch takes landed files up to ``max_bytes_per_trigger``, however many
    they are, or ``max_files_per_trigger`` files when that is given.
    """
    state = VersionedState(spark, target)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        if not state.committed(epoch_id):
            merge_report_batch(state, batch, epoch_id)

    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    writer = (spark.readStream.schema(EVENT_REPORTS).option(*limit)
              .parquet(landing).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The committed events, evidence or subjects table of a stream."""
    parts, merged = TABLES[table]
    columns = parts(E.with_facts(spark.createDataFrame([], EVENT_REPORTS))).schema
    return merged(VersionedState(spark, target).parts(table, columns))


def current_events(spark: SparkSession, target: str) -> DataFrame:
    return current_table(spark, target, "events").select(*E.EVENT_COLUMNS)


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed report file through the deduplication and return the events."""
    work = fresh_folder(spark, "stream-events")
    q = run_stream_event_ingest(spark, landed_files(root, "event_reports"), f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return current_events(spark, f"{work}/state")
