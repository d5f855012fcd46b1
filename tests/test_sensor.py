"""Sensor cleaning and temperature analytics against their reference SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import sensor
from tests.conftest import assert_same_rows

SENSOR_QUERIES = [
    "clean_readings",
    "temperature_extremes",
    "temperature_percentile_bounds",
    "temperature_stage_counts",
    "readings_date_range",
    "daily_mean_temperature",
    "room_daily_temperature",
    "daily_in_out_temperature",
    "hourly_temperature_profile",
    "reject_bad_readings",
    "duplicate_readings",
    "room_extreme_days",
    "readings_rolling_mean",
    "room_temperature_anomalies",
]


def _readings(spark, rows, scratch, name):
    path = str(scratch / f"sensor_{name}")
    spark.createDataFrame(rows, "id string, room_id string, noted_date string, temp int, out_in string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/iot_readings.parquet")
    return path


def test_marker_strip_and_trim_bounds(spark, scratch):
    # made-up readings: markers with tabs and no-break spaces, a NULL temperature
    rows = [
        ("a", "r1", "1-2-2025 9:30", 1, "In"),
        ("b", "r1", "01-02-2025 10:00", 2, " in "),
        ("c", "r1", "1-2-2025 11:00", 3, "\tIN"),
        ("d", "r1", "1-2-2025 12:00", 10, "In "),
        ("e", "r1", "1-2-2025 13:00", None, "In"),
        ("f", "r1", "1-2-2025 14:00", 5, "inside"),
        ("g", "r1", "1-2-2025 15:00", 5, None),
    ]
    src = _readings(spark, rows, scratch, "trim")
    bounds = sensor.temperature_percentile_bounds(spark, src).first()
    assert bounds.p5 == pytest.approx(1.15) and bounds.p95 == pytest.approx(8.95)
    assert bounds.indoor_values == 4
    kept = sensor.cleaned_readings(spark, src).orderBy("id").collect()
    assert [r.id for r in kept] == ["b", "c"]
    assert [r.out_in for r in kept] == [" in ", "\tIN"]  # stored text unchanged
    assert kept[0].noted_date == dt.datetime(2025, 2, 1, 10, 0)


def test_all_equal_values_survive(spark, scratch):
    rows = [(str(i), "r", "2-3-2025 8:00", 20, "In") for i in range(7)]
    src = _readings(spark, rows, scratch, "equal")
    assert sensor.cleaned_readings(spark, src).count() == 7


def test_day_first_parse_rejects_impossible_and_other_layouts(spark, scratch):
    rows = [
        ("a", "r", "8-2-2018 9:30", 20, "In"),
        ("b", "r", "2018/02/08 09:30", 20, "In"),
        ("c", "r", "31-02-2025 10:00", 20, "In"),
        ("d", "r", None, 20, "In"),
    ]
    src = _readings(spark, rows, scratch, "parse")
    kept = sensor.cleaned_readings(spark, src).collect()
    assert [(r.id, r.noted_date) for r in kept] == [("a", dt.datetime(2018, 2, 8, 9, 30))]
    counts = dict((r.stage, r.row_count) for r in sensor.temperature_stage_counts(spark, src).collect())
    assert counts == {"read": 4, "indoor": 4, "trimmed": 4, "removed": 0, "dated": 1, "rejected": 3}
    reasons = sorted((r.id, r.reason) for r in sensor.reject_bad_readings(spark, src, str(scratch / "rej")).collect())
    assert reasons == [("b", "time"), ("c", "time"), ("d", "time")]


def test_extremes_ties_go_to_earlier_date(spark, scratch):
    # six days with the same mean: both lists keep the five earliest
    rows = [(f"{d}", "r", f"{d}-3-2025 10:00", 30, "In") for d in range(1, 7)]
    rows += [(f"x{d}", "r", f"{d}-3-2025 11:00", 30, "In") for d in range(1, 7)]
    src = _readings(spark, rows, scratch, "ties")
    out = sensor.temperature_extremes(spark, src, str(scratch / "ties_out")).collect()
    hottest = [r.date.day for r in sorted(out, key=lambda r: r.rank) if r.list == "hottest"]
    coldest = [r.date.day for r in sorted(out, key=lambda r: r.rank) if r.list == "coldest"]
    assert hottest == [1, 2, 3, 4, 5] and coldest == [1, 2, 3, 4, 5]


def test_half_even_mean_is_exact(spark, scratch):
    # 40 readings summing to 1201 average exactly 30.025, which rounds to the even 30.02;
    # 200 readings averaging exactly 30.015 round up to 30.02
    rows = [(f"a{i}", "r", "1-3-2025 10:00", 30, "In") for i in range(39)] + [("a39", "r", "1-3-2025 10:00", 31, "In")]
    rows += [(f"b{i}", "r", "2-3-2025 10:00", 30, "In") for i in range(197)] + [(f"c{i}", "r", "2-3-2025 10:00", 31, "In") for i in range(3)]
    src = _readings(spark, rows, scratch, "half_even")
    got = {r.date.day: r.avg_temp for r in sensor.daily_means(
        spark.read.parquet(f"{src}/iot_readings.parquet")
        .withColumn("date", F.to_date(sensor.parse_day_first("noted_date")))).collect()}
    assert got == {1: 30.02, 2: 30.02}


def test_duplicate_readings_counts_versions(spark, scratch):
    rows = [("a", "r", "1-3-2025 10:00", 30, "In")] * 3 + [("b", "r", None, None, None)] * 2 + [("c", "r", "x", 1, "Out")]
    src = _readings(spark, rows, scratch, "dups")
    got = [tuple(r) for r in sensor.duplicate_readings(spark, src).collect()]
    assert_same_rows(got, [("a", 3, 1), ("b", 2, 1)])


def test_rolling_mean_window_is_seven_days(spark, scratch):
    # ten readings per day, so the p5-p95 trim keeps every value
    rows = [(f"{day}-{i}", "r", f"{day}-3-2025 10:00", temp, "In")
            for day, temp in ((1, 10), (7, 20), (8, 30)) for i in range(10)]
    src = _readings(spark, rows, scratch, "rolling")
    got = {r.date.day: (r.readings_7d, r.avg_temp_7d) for r in sensor.readings_rolling_mean(spark, src).collect()}
    assert got == {1: (10, 10.0), 7: (20, 15.0), 8: (20, 25.0)}
