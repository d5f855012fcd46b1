"""Streaming replication, hourly counts and room statistics: batching, restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.streaming import events as event_stream
from quarry.streaming import sensor as sensor_stream
from quarry.streaming.reference_sql import reference_sql
from tests.conftest import assert_matches_sql, assert_same_rows


def _split_by_id(spark, source, table, folder, parts):
    """Write the export as ``parts`` files in ``_id`` order, the way new exports would land."""
    docs = spark.read.parquet(f"{source}/{table}.parquet")
    key = "_id" if "_id" in docs.columns else "id"
    ranked = docs.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/landing_{i:03d}")
    return [f"{folder}/landing_{i:03d}" for i in range(1, parts + 1)]


def test_replaced_export_is_read_again(spark, sf001, scratch):
    source = str(scratch / "replaced_export")
    docs = spark.read.parquet(f"{sf001}/event_logs_src.parquet")
    export = f"{source}/event_logs_src.parquet"
    docs.where("_id < '65e0000000000000000020'").coalesce(1).write.parquet(export)
    first = event_stream.stream_event_counts_hourly(spark, source).agg(F.sum("events")).first()[0]
    assert event_stream.stream_event_counts_hourly(spark, source).agg(F.sum("events")).first()[0] == first
    written = next((scratch / "replaced_export" / "event_logs_src.parquet").glob("part-*"))
    docs.coalesce(1).write.parquet(f"{source}/whole")
    written.with_name(f".{written.name}.crc").unlink()
    written.write_bytes(next((scratch / "replaced_export" / "whole").glob("part-*")).read_bytes())
    assert_matches_sql(event_stream.stream_event_counts_hourly(spark, source), sf001, reference_sql("stream_event_counts_hourly"))


def test_replayed_batch_is_idempotent(spark, sf001, scratch):
    paths = event_stream.EventStreamPaths.under(str(scratch / "event_replay"))
    docs = spark.read.parquet(f"{sf001}/event_logs_src.parquet")
    first, second = docs.where(F.col("_id") < "65e0000000000000000020"), docs.where(F.col("_id") >= "65e0000000000000000020")
    event_stream.merge_event_batch(spark, first, 0, paths)
    event_stream.merge_event_batch(spark, second, 1, paths)
    before = [tuple(r) for r in event_stream.hourly_counts(spark, paths).collect()]
    event_stream.merge_event_batch(spark, second, 1, paths)  # the same batch again after a stop
    assert_same_rows([tuple(r) for r in event_stream.hourly_counts(spark, paths).collect()], before)
    assert event_stream.stored_events(spark, paths).count() == docs.select("event_id").distinct().count()


def test_room_stats_in_batches_with_restart(spark, sf001, scratch):
    parts = _split_by_id(spark, sf001, "iot_readings", str(scratch / "iot_landing"), 3)
    landing = str(scratch / "iot_landing_live")
    paths = sensor_stream.RoomStatsPaths.under(str(scratch / "rooms_batches"))
    spark.read.parquet(parts[0]).write.mode("overwrite").parquet(f"{landing}/f0")
    sensor_stream.run_room_stats_stream(spark, f"{landing}/f*", paths, max_files_per_trigger=1)
    for i, part in enumerate(parts[1:], start=1):
        spark.read.parquet(part).write.mode("overwrite").parquet(f"{landing}/f{i}")
    sensor_stream.run_room_stats_stream(spark, f"{landing}/f*", paths, max_files_per_trigger=1)
    once = sensor_stream.RoomStatsPaths.under(str(scratch / "rooms_once"))
    sensor_stream.run_room_stats_stream(spark, f"{sf001}/iot_readings*.parquet", once)
    assert_same_rows([tuple(r) for r in sensor_stream.current_room_stats(spark, paths).collect()],
                     [tuple(r) for r in sensor_stream.current_room_stats(spark, once).collect()])
