"""Full load and trailing reload of the partitioned readings table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import loads, sensor
from quarry.sources.schemas import TEMPERATURE_READINGS
from tests.conftest import assert_same_rows


def _rows(days, tag, extra=()):
    return [(f"{tag}{d}", "r", dt.datetime(2025, 1, d, 10), 20 + d, "In", dt.date(2025, 1, d)) for d in days] + list(extra)


def _table(spark, name, rows, scratch):
    df = spark.createDataFrame(rows, TEMPERATURE_READINGS)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    loads.load_readings_full(spark, df, name, str(scratch / "tables" / name), allow_empty=True)
    return name


def test_reload_replaces_window_and_drops_stale_days(spark, scratch):
    # target holds days 1-12 plus a row without a date; the source has days 1-10 without day 8
    undated = ("nodate", "r", dt.datetime(2025, 1, 1, 9), 5, "In", None)
    table = _table(spark, "reload_n6", _rows(range(1, 13), "old", [undated]), scratch)
    source = spark.createDataFrame(_rows([d for d in range(1, 11) if d != 8], "new"), TEMPERATURE_READINGS)
    result = loads.reload_recent_days(spark, source, table)
    assert result.cutoff == dt.date(2025, 1, 7)
    assert (result.deleted_rows, result.inserted_rows, result.kept_rows) == (6, 3, 7)
    got = sorted((r.id, r.date) for r in spark.table(table).collect())
    expected = sorted([(f"old{d}", dt.date(2025, 1, d)) for d in range(1, 7)] + [("nodate", None)]
                      + [(f"new{d}", dt.date(2025, 1, d)) for d in (7, 9, 10)], key=lambda x: (x[0], str(x[1])))
    assert got == sorted(expected, key=lambda x: (x[0], str(x[1])))
    again = loads.reload_recent_days(spark, source, table)
    assert again.cutoff == result.cutoff
    assert sorted((r.id, r.date) for r in spark.table(table).collect()) == got  # a rerun changes nothing


def test_reload_of_empty_source_leaves_table(spark, scratch):
    table = _table(spark, "reload_empty", _rows(range(1, 4), "old"), scratch)
    before = sorted(tuple(r) for r in spark.table(table).collect())
    result = loads.reload_recent_days(spark, spark.createDataFrame([], TEMPERATURE_READINGS), table)
    assert result.cutoff is None and result.kept_rows == 3
    assert sorted(tuple(r) for r in spark.table(table).collect()) == before


def test_reload_requires_existing_table(spark):
    with pytest.raises(ValueError):
        loads.reload_recent_days(spark, spark.createDataFrame([], TEMPERATURE_READINGS), "no_such_table")


def test_full_load_refuses_empty_source_and_keeps_rows(spark, scratch):
    table = _table(spark, "full_load_guard", _rows(range(1, 3), "keep"), scratch)
    with pytest.raises(Exception):
        loads.load_readings_full(spark, spark.createDataFrame([], TEMPERATURE_READINGS), table)
    assert spark.table(table).count() == 2


def test_reload_on_exported_table_matches_rule(spark, sf001, scratch):
    seed = spark.read.parquet(f"{sf001}/temperature_readings.parquet")
    table = "reload_export_check"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loads.load_readings_full(spark, seed, table, str(scratch / "tables" / table))
    result = loads.incremental_reload(spark, sf001, table)
    cleaned = sensor.cleaned_readings(spark, sf001)
    cutoff = F.lit(result.cutoff)
    expected = seed.where((F.col("date") < cutoff) | F.col("date").isNull()).unionByName(cleaned.where(F.col("date") >= cutoff))
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], [tuple(r) for r in expected.collect()])
