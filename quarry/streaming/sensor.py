"""Hourly indoor temperature statistics per room from the sensor feed, with Structured Streaming.

A stateful streaming aggregation keeps running count, sum, minimum and maximum per
(room, hour) in Spark's state store. There is no watermark: a reading for any past hour still
updates its hour. The query runs in *update* mode; each micro-batch's changed groups (with their
full running totals) are written with ``foreachBatch`` into partition ``batch=<id>`` of a change
log, overwriting only that partition, so a replayed batch rewrites the same rows. The current
statistics are the latest row per group across the log.

For large state, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``); the plan does not change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hour_start, parse_day_first
from quarry.operators.dedup import keep_last
from quarry.plans.sensor import is_indoor
from quarry.session import hadoop_path_exists
from quarry.sources.schemas import IOT_READINGS
from quarry.streaming.progress import progress_folder

BATCH_COL = "batch"


@dataclass(frozen=True)
class RoomStatsPaths:
    changes: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "RoomStatsPaths":
        return cls(f"{root}/changes", f"{root}/checkpoint")


def indoor_hourly_state(readings: DataFrame) -> DataFrame:
    """Running per-(room, hour) aggregates over indoor rows with a valid time and temperature."""
    noted = parse_day_first("noted_date")
    rows = (readings.where(is_indoor() & F.col("temp").isNotNull())
            .withColumn("noted_at", noted)
            .where(F.col("noted_at").isNotNull()))
    return rows.groupBy("room_id", hour_start("noted_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temp").alias("temp_sum"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


def _write_changes(batch: DataFrame, batch_id: int, paths: RoomStatsPaths) -> None:
    (batch.withColumn(BATCH_COL, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(paths.changes))


def run_room_stats_stream(spark: SparkSession, source_pattern: str, paths: RoomStatsPaths,
                          max_files_per_trigger: int | None = None) -> None:
    """Process every reading available now, resuming from the checkpoint, then stop."""
    reader = spark.readStream.schema(IOT_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = indoor_hourly_state(reader.parquet(source_pattern))
    query = (state.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: _write_changes(df, batch_id, paths))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


CHANGES = (f"room_id STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, temp_sum BIGINT, min_temp INT, "
           f"max_temp INT, {BATCH_COL} BIGINT")


def current_room_stats(spark: SparkSession, paths: RoomStatsPaths) -> DataFrame:
    if hadoop_path_exists(spark, paths.changes):
        changes = spark.read.schema(CHANGES).parquet(paths.changes)
    else:
        changes = spark.createDataFrame([], CHANGES)
    latest = keep_last(changes, ["room_id", "hour_start"], BATCH_COL)
    return latest.select(
        "room_id", "hour_start", F.col("readings").cast("long"), F.col("min_temp").cast("int"),
        F.col("max_temp").cast("int"), (F.col("temp_sum") / F.col("readings")).alias("avg_temp"))


def _updated_room_stats(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Run the sensor stream with the job's own progress; return the current statistics."""
    pattern = f"{source_dir.rstrip('/')}/iot_readings*.parquet"
    paths = RoomStatsPaths.under(progress_folder(spark, pattern, job))
    run_room_stats_stream(spark, pattern, paths)
    return current_room_stats(spark, paths)


def stream_indoor_hourly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sensor stream over the folder's reading exports; return the current statistics."""
    return _updated_room_stats(spark, source_dir, "room_stats")


def heat_alerts(stats: DataFrame, threshold: float = 34.0) -> DataFrame:
    """Rooms and hours whose mean temperature is above ``threshold``."""
    return stats.where(F.col("avg_temp") > threshold).select("room_id", "hour_start", "readings", "avg_temp")


def stream_room_heat_alerts(spark: SparkSession, source_dir: str, threshold: float = 34.0) -> DataFrame:
    """One alert for every room and hour whose mean indoor temperature is above ``threshold``.

    Late readings of any past hour still count: an alert follows its hour's running mean, and goes when
    the mean falls back to the threshold.
    """
    return heat_alerts(_updated_room_stats(spark, source_dir, "room_heat_alerts"), threshold)
