"""Load the cleaned sensor readings into ``temperature_readings``: full refresh or trailing reload.

The table is partitioned by ``date``, so a reload touches only the days it replaces and readers of
older days get partition pruning.

Trailing reload rule: ``cutoff`` is the *source's* latest date minus ``days`` (so ``days + 1``
calendar days reload). Afterwards the table holds every existing row dated before the cutoff (or
with no date), unchanged, plus every source row dated on or after it. Existing days at or after the
cutoff disappear even when the source lacks them. The sequence is:

1. compute the cutoff once, as a literal, so every later scan prunes partitions;
2. stage and validate the source rows from the cutoff on;
3. ``INSERT OVERWRITE ... PARTITION (date)`` in *dynamic* mode: replaces exactly the days present;
4. empty every remaining day at or after the cutoff with a *static* single-partition overwrite.

New rows are written before stale days are emptied, so a rerun after a failure converges on the
same table. An empty source leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reconcile import differing_keys
from quarry.plans.sensor import CLEAN_COLUMNS, cleaned_readings
from quarry.session import overwrite_mode, remove_own_path, run_id
from quarry.sinks.tables import (LoadResult, conform, create_table_if_absent, empty_partitions, full_refresh,
                                 partition_values, stage)
from quarry.sources import read_table
from quarry.sources.schemas import TEMPERATURE_READINGS, column_names

READINGS_TABLE = "temperature_readings"
READINGS_PARTITION = "date"
RELOAD_DAYS = 3


@dataclass
class ReloadResult:
    cutoff: dt.date | None
    deleted_rows: int
    inserted_rows: int
    kept_rows: int


def _quote(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def load_readings_full(spark: SparkSession, readings: DataFrame, table: str = READINGS_TABLE,
                       location: str | None = None, allow_empty: bool = False) -> LoadResult:
    """Replace every row of the readings table, keeping its definition. No key, no deduplication."""
    return full_refresh(spark, readings, table, TEMPERATURE_READINGS, allow_empty=allow_empty,
                        location=location, partition_by=[READINGS_PARTITION])


def full_load_readings(spark: SparkSession, source_dir: str, table: str = READINGS_TABLE) -> DataFrame:
    """Clean the sensor export and replace the contents of ``temperature_readings`` with it."""
    load_readings_full(spark, cleaned_readings(spark, source_dir), table)
    return spark.table(table)


def reload_cutoff(source: DataFrame, days: int = RELOAD_DAYS) -> dt.date | None:
    """The source's latest date minus ``days``; None for an empty source."""
    row = source.agg(F.max("date").alias("last")).first()
    return None if row is None or row["last"] is None else row["last"] - dt.timedelta(days=days)


def target_counts(target: DataFrame, cutoff: dt.date | None) -> tuple[int, int]:
    """Target rows a reload at ``cutoff`` deletes and keeps, from one pass over the date column."""
    if cutoff is None:
        return 0, target.count()
    at_or_after = F.col("date") >= F.lit(cutoff)
    t = target.select("date").agg(F.count_if(at_or_after).alias("deleted"),
                                  F.count_if(~F.coalesce(at_or_after, F.lit(False))).alias("kept")).first()
    return int(t["deleted"]), int(t["kept"])


def reload_counts(target: DataFrame, source: DataFrame, cutoff: dt.date | None) -> ReloadResult:
    """What a reload at ``cutoff`` deletes, inserts and keeps."""
    deleted, kept = target_counts(target, cutoff)
    inserted = 0 if cutoff is None else source.where(F.col("date") >= F.lit(cutoff)).count()
    return ReloadResult(cutoff, deleted, int(inserted), kept)


def reload_recent_days(spark: SparkSession, source: DataFrame, table: str = READINGS_TABLE,
                       days: int = RELOAD_DAYS) -> ReloadResult:
    """Reload the trailing window of ``source`` into the (existing) partitioned readings table.

    ``source`` is computed once and staged; its last day and the reloaded rows are read from there.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"{table} must exist before a reload")
    staged_path, _ = stage(spark, conform(source, TEMPERATURE_READINGS), table)
    try:
        everything = spark.read.schema(TEMPERATURE_READINGS).parquet(staged_path)
        cutoff = reload_cutoff(everything, days)
        result = ReloadResult(cutoff, 0, 0, 0)
        result.deleted_rows, result.kept_rows = target_counts(spark.table(table), cutoff)
        if cutoff is None:
            return result
        names = ", ".join(f"`{c}`" for c in column_names(TEMPERATURE_READINGS))
        staged = everything.where(F.col("date") >= F.lit(cutoff))
        view = f"__quarry_reload_{run_id()}"
        staged.createOrReplaceTempView(view)
        with overwrite_mode(spark, "dynamic"):
            spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (date) "
                      f"SELECT /*+ REBALANCE(date) */ {names} FROM {view}")
        per_day = staged.groupBy("date").count().collect()
        reloaded = {r["date"].isoformat() for r in per_day}
        spark.catalog.dropTempView(view)
        stale = [v for v in partition_values(spark, table, READINGS_PARTITION)
                 if v >= cutoff.isoformat() and v not in reloaded]
        empty_partitions(spark, table, READINGS_PARTITION, sorted(stale))
        spark.catalog.refreshTable(table)
        result.inserted_rows = sum(r["count"] for r in per_day)
        return result
    finally:
        remove_own_path(spark, staged_path)


def load_readings_incremental(readings: DataFrame, table: str = READINGS_TABLE, days: int = RELOAD_DAYS) -> ReloadResult:
    """Reload the trailing ``days + 1`` calendar days of cleaned ``readings`` into ``table``."""
    return reload_recent_days(readings.sparkSession, readings, table, days)


def incremental_reload(spark: SparkSession, source_dir: str, table: str = READINGS_TABLE,
                       days: int = RELOAD_DAYS) -> ReloadResult:
    """Clean the sensor export and reload its trailing ``days + 1`` calendar days into ``table``."""
    return load_readings_incremental(cleaned_readings(spark, source_dir), table, days)


def incremental_reload_readings(spark: SparkSession, source_dir: str, table: str = READINGS_TABLE,
                                days: int = RELOAD_DAYS) -> DataFrame:
    """Run the trailing reload against an existing ``table`` and return the table afterwards."""
    incremental_reload(spark, source_dir, table, days)
    return spark.table(table)


def incremental_reload_counts(spark: SparkSession, source_dir: str, days: int = RELOAD_DAYS) -> DataFrame:
    """Dry run of the trailing reload against the exported ``temperature_readings`` table:
    the cutoff and the rows that would be deleted, inserted and kept."""
    source = cleaned_readings(spark, source_dir)
    target = read_table(spark, source_dir, READINGS_TABLE)
    r = reload_counts(target, source, reload_cutoff(source, days))
    return spark.createDataFrame([(r.cutoff, r.deleted_rows, r.inserted_rows, r.kept_rows)],
                                 "cutoff date, deleted_rows long, inserted_rows long, kept_rows long")


def ensure_readings_table(spark: SparkSession, table: str = READINGS_TABLE, location: str | None = None) -> str:
    """Create the partitioned readings table if it does not exist yet."""
    return create_table_if_absent(spark, table, TEMPERATURE_READINGS, location, [READINGS_PARTITION])


def reconcile_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading ids whose rows in the exported ``temperature_readings`` differ from the cleaned sensor export."""
    return differing_keys(cleaned_readings(spark, source_dir), read_table(spark, source_dir, READINGS_TABLE), "id", CLEAN_COLUMNS)
