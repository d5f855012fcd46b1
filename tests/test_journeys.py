"""Conversion, attribution, ticket history, moderation and room health against SQL and plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import random
import xml.etree.ElementTree as ET

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import UNICODE_SPACE_CHARS
from quarry.operators.asof import latest_at
from quarry.operators.quantiles import group_quantiles
from quarry.operators.reconcile import differing_keys
from quarry.operators.skew import join_per_key
from quarry.plans import conversion, flatten, loads, reviews, rooms, support
from quarry.plans.reference_sql import reference_sql
from tests.conftest import assert_matches_sql

JOBS = {
    "user_conversion": conversion, "purchase_recommendation_attribution": conversion, "user_retention_cohorts": conversion,
    "support_ticket_history": support, "moderation_latency": reviews, "room_reporting_gaps": rooms, "reconcile_readings": loads,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, name, where):
    source = request.getfixturevalue(where)
    assert_matches_sql(getattr(JOBS[name], name)(spark, source), source, reference_sql(name))


def test_latest_value_equals_a_search_over_all_values(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["hot", "hot", "hot", "a", "b"]), draw.choice([None, *range(40)])) for i in range(400)]
    values = [(f"{i:03}", draw.choice(["hot", "hot", "a", "c"]), draw.choice([None, *range(5, 40)])) for i in range(90)]
    found = latest_at(spark.createDataFrame(rows, "n int, who string, at int"), spark.createDataFrame(values, "name string, who string, at int"),
                      "who", "at", "name", ["name"], partitions=7).collect()
    for row in found:
        known = [(at, name) for name, who, at in values if who == row.who and at is not None and row.at is not None and at <= row.at]
        assert row.name == max(known, default=(None, None))[1]
    assert sorted(r.n for r in found) == list(range(400))


def test_group_quantiles_are_exact_for_a_hot_group(spark):
    draw = random.Random(4)
    rows = [("hot" if i % 3 else f"g{i % 5}", draw.choice([None, 1.5, draw.random()])) for i in range(900)] + [("none", None)]
    frame = spark.createDataFrame(rows, "grp string, v double").repartition(6)
    found = {r.grp: tuple(r)[1:] for r in group_quantiles(frame, "grp", "v", [0.0, 0.5, 0.95]).collect()}
    con = duckdb.connect()
    con.execute("create table t (grp varchar, v double)")
    con.executemany("insert into t values (?, ?)", rows)
    wanted = con.execute("select grp, count(v), quantile_cont(v, 0), quantile_cont(v, 0.5), quantile_cont(v, 0.95) from t where v is not null group by grp")
    assert found == {grp: pytest.approx(tuple(rest)) for grp, *rest in wanted.fetchall()}


def test_a_join_with_hot_keys_finds_the_same_rows(spark):
    rows = spark.createDataFrame([("hot" if i % 2 else f"k{i % 40}", i) for i in range(500)] + [(None, -1)], "k string, i int")
    values = rows.groupBy("k").agg(F.count("i").alias("rows")).where("k <> 'k2'").withColumn("v", F.upper("k"))
    for share in (1, 10, 1000):
        found = join_per_key(rows, values, ["k"], 501, share=share).collect()
        assert sorted(tuple(r) for r in found) == sorted((r.k, r.i, r.k.upper()) for r in rows.collect() if r.k not in (None, "k2"))


def test_equal_rows_must_stand_equally_often(spark):
    schema = "id string, a int, b string"
    source = spark.createDataFrame([("same", 1, None), ("same", 1, None), ("fewer", 1, "x"), ("fewer", 1, "x"), ("gone", 1, "x"), ("case", 1, "x")], schema)
    target = spark.createDataFrame([("same", 1, None), ("same", 1, None), ("fewer", 1, "x"), ("new", 2, "x"), ("case", 1, "X")], schema)
    found = {tuple(r) for r in differing_keys(source, target, "id", ["id", "a", "b"]).collect()}
    assert found == {("fewer", "changed", 2, 1), ("gone", "missing", 1, 0), ("new", "unexpected", 0, 1), ("case", "changed", 1, 1)}


def test_a_full_load_leaves_nothing_to_reconcile(spark, sf0001):
    loaded = loads.full_load_readings(spark, sf0001, "reconciled_readings")
    columns = ["id", "room_id", "noted_date", "temp", "out_in", "date"]
    assert differing_keys(loads.cleaned_readings(spark, sf0001), loaded, "id", columns).count() == 0


@pytest.mark.parametrize("where", ["sf0001", "sf001", "odd"])
def test_forecasts_beat_the_rooms_means(spark, request, where):
    source = request.getfixturevalue(where)
    rows = rooms.room_temperature_forecast(spark, source).collect()
    daily = [r for r in rooms.room_daily_temperature(spark, source).collect() if r.room_id is not None]
    end = max(r.date for r in daily)
    past = collections.defaultdict(list)
    for r in daily:
        if r.date <= end - dt.timedelta(days=7):
            past[r.room_id].append(r.avg_temp)
    actual = {(r.room_id, r.date): r.avg_temp for r in daily}
    dates = {end + dt.timedelta(days=d) for d in range(-6, 8)}
    assert {(r.room_id, r.date) for r in rows} == {(room, date) for room in past for date in dates} and len(rows) == 14 * len(past)
    assert all(r.actual == actual.get((r.room_id, r.date)) and r.forecast is not None for r in rows)
    known = [r for r in rows if r.actual is not None]
    mean_error = sum(abs(sum(past[r.room_id]) / len(past[r.room_id]) - r.actual) for r in known)
    assert sum(abs(r.forecast - r.actual) for r in known) <= mean_error


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_daily_value_shares_equal_reading_the_documents(spark, request, where):
    source = request.getfixturevalue(where)

    def number(parent, tag):
        found = None if parent is None else parent.find(tag)
        text = ("" if found is None else found.text or "").strip(UNICODE_SPACE_CHARS)
        whole, _, part = text.partition(".")
        plain = all(p.isascii() and p.isdigit() for p in ([whole, part] if "." in text else [whole]))
        return float(text) if plain else None

    wanted = {}
    for doc_id, xml in spark.read.parquet(f"{source}/nutrition_xml.parquet").select("doc_id", "xml").collect():
        root = ET.fromstring(xml.encode())
        for index, food in enumerate(root.findall("food"), 1):
            for tag in ("total-fat", "saturated-fat", "cholesterol", "sodium", "carb", "fiber", "protein"):
                amount, daily = number(food, tag), number(root.find("daily-values"), tag)
                if amount is not None and daily:
                    wanted[doc_id, index, tag] = (amount, daily, pytest.approx(100 * amount / daily))
    found = {(r.doc_id, r.food_index, r.nutrient): (r.amount, r.daily_value, r.percent) for r in flatten.food_daily_value_shares(spark, source).collect()}
    assert found == wanted and len(found) > 1000
