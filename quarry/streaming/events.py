"""Continuous replication of event documents, and hourly event counts, with Structured Streaming.

New export files matching the source pattern are read as a stream. Each micro-batch is merged
with ``foreachBatch``:

1. keep the first document per ``event_id`` within the batch (smallest ``_id``);
2. drop ids already stored by *earlier* batches (an anti-join on the key);
3. write the new rows into the ``events`` folder as partition ``ingest_batch=<id>``;
4. count the new rows per (hour, event type) and write those counts as the same partition of the
   ``hourly_deltas`` folder.

Both writes overwrite only their own batch partition and step 2 ignores the current batch's
partition, so a batch replayed after a stop rewrites exactly what it wrote before: the sinks are
idempotent and a restart resumes from the checkpoint without loss or double counting. Documents
arrive in ``_id`` order, so "first stored" is "smallest ``_id``"; a later re-send never replaces a
stored row. Late events (old timestamps) count in their own hour whenever they arrive: there is
no watermark, because nothing may be dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hour_start
from quarry.operators.dedup import keep_first
from quarry.plans.replication import event_logs_rows
from quarry.session import hadoop_path_exists
from quarry.sources.schemas import EVENT_LOGS, EVENT_LOGS_SRC
from quarry.streaming.progress import progress_folder

BATCH_COL = "ingest_batch"


@dataclass(frozen=True)
class EventStreamPaths:
    events: str
    hourly_deltas: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "EventStreamPaths":
        return cls(f"{root}/events", f"{root}/hourly_deltas", f"{root}/checkpoint")


def default_paths(spark: SparkSession, source_pattern: str, job: str = "event_logs") -> EventStreamPaths:
    return EventStreamPaths.under(progress_folder(spark, source_pattern, job))


def _write_batch_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def merge_event_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: EventStreamPaths) -> None:
    """Append the batch's not-yet-stored events and their hourly counts (idempotent per batch)."""
    first = keep_first(batch, "event_id", "_id")
    if hadoop_path_exists(spark, paths.events):
        stored = spark.read.parquet(paths.events).where(F.col(BATCH_COL) < batch_id).select("event_id")
        first = first.join(stored, "event_id", "left_anti")
    rows = event_logs_rows(first).withColumn(BATCH_COL, F.lit(batch_id))
    _write_batch_partition(rows, paths.events)
    written = spark.read.parquet(paths.events).where(F.col(BATCH_COL) == batch_id)
    counts = (written.where(F.col("timestamp").isNotNull())
              .groupBy(hour_start("timestamp").alias("window_start"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"))
              .withColumn(BATCH_COL, F.lit(batch_id)))
    _write_batch_partition(counts, paths.hourly_deltas)


def run_event_stream(spark: SparkSession, source_pattern: str, paths: EventStreamPaths,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every event document available now, resuming from the checkpoint, then stop."""
    reader = spark.readStream.schema(EVENT_LOGS_SRC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_pattern)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_event_batch(spark, df, batch_id, paths))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


STORED_EVENTS = EVENT_LOGS + f", {BATCH_COL} BIGINT"
HOURLY_DELTAS = f"window_start TIMESTAMP_NTZ, event_type STRING, events BIGINT, {BATCH_COL} BIGINT"


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if hadoop_path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def stored_events(spark: SparkSession, paths: EventStreamPaths) -> DataFrame:
    return _read_or_empty(spark, paths.events, STORED_EVENTS).drop(BATCH_COL)


def hourly_counts(spark: SparkSession, paths: EventStreamPaths) -> DataFrame:
    deltas = _read_or_empty(spark, paths.hourly_deltas, HOURLY_DELTAS)
    return deltas.groupBy("window_start", "event_type").agg(F.sum("events").cast("long").alias("events"))


def event_source_pattern(source_dir: str) -> str:
    """Every event export file in a folder: ``event_logs_src*.parquet``."""
    return f"{source_dir.rstrip('/')}/event_logs_src*.parquet"


def stream_replicate_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the event replication stream over the folder's event exports; return the stored events."""
    pattern = event_source_pattern(source_dir)
    paths = default_paths(spark, pattern)
    run_event_stream(spark, pattern, paths)
    return stored_events(spark, paths)


def stream_event_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the event stream and return distinct events per (UTC hour, event type)."""
    pattern = event_source_pattern(source_dir)
    paths = default_paths(spark, pattern, "event_counts")
    run_event_stream(spark, pattern, paths)
    return hourly_counts(spark, paths)
