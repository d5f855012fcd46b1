"""Physical-plan checks: JVM-only expressions, no single-partition exchanges, pushdown, pruning."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quarry.plans import loads, replication, reviews, sensor
from quarry.plans.replication import EVENT_LOGS
from quarry.sources.schemas import TEMPERATURE_READINGS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trim_bounds_reach_the_scan(spark, sf0001):
    plan = plan_text(sensor.cleaned_readings(spark, sf0001))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", plan)[0]
    assert "GreaterThanOrEqual(temp," in pushed and "LessThanOrEqual(temp," in pushed
    assert "ReadSchema: struct<id:string,room_id:string,noted_date:string,temp:int,out_in:string>" in plan


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    lines = plan_text(replication.first_documents(spark, sf0001, EVENT_LOGS)).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit [event_id" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(event_id" in line]
    assert partial and exchange and exchange[0] < partial[0]  # printed top-down: the limit runs below the shuffle


def test_reload_window_prunes_partitions(spark, scratch):
    rows = [(f"r{d}", "room", dt.datetime(2025, 1, d, 9), 20, "In", dt.date(2025, 1, d)) for d in range(1, 29)]
    table = "plan_pruning"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loads.load_readings_full(spark, spark.createDataFrame(rows, TEMPERATURE_READINGS), table, str(scratch / table))
    recent = spark.table(table).where(F.col("date") >= F.lit(dt.date(2025, 1, 25)))
    plan = plan_text(recent)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert len(recent.collect()) == 4
    scan = recent._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 4
