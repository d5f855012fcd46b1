"""Building blocks: projections, aggregates, sorts, scanners, sinks and scalar functions."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import functions as QF
from quarry.operators import transforms as T
from quarry.session import SessionConf, workspace_root
from quarry.sources import files


def test_half_even_rounding_matches_numpy(spark):
    values = spark.range(0, 100_000).select((F.col("id") / 1000.0).alias("x"))
    got = [r[0] for r in values.select(QF.round_half_even("x")).collect()]
    expected = np.round(np.arange(100_000) / 1000.0, 2)
    assert np.array_equal(np.array(got), expected)


def test_two_rounding_rules(spark):
    row = spark.createDataFrame([(0.125, 1.0049999999999997)], "a double, b double").select(
        QF.round_half_even("a").alias("even"), QF.round_half_up("a").alias("up"), QF.round_half_up("b").alias("noise")
    ).first()
    assert row.even == 0.12 and row.up == decimal.Decimal("0.13") and row.noise == decimal.Decimal("1.01")


def test_exact_integer_rounding(spark):
    df = spark.createDataFrame([(n, d) for n in range(-25, 26) for d in (1, 2, 4, 10)], "n long, d long")
    for r in df.select("n", "d", QF.div_round_half_even("n", "d").alias("e"), QF.div_round_half_up("n", "d").alias("u")).collect():
        exact = decimal.Decimal(r.n) / decimal.Decimal(r.d)
        assert r.e == int(exact.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))
        assert r.u == int(exact.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def test_time_helpers(spark):
    row = spark.createDataFrame([("2025-03-01T10:00:00Z", "2025-03-01T11:30:00Z")], "s string, e string").select(
        QF.elapsed(QF.parse_iso_utc("s"), QF.parse_iso_utc("e"), "minute").alias("m"),
        QF.elapsed(QF.parse_iso_utc("s"), QF.parse_iso_utc("e"), "hour").alias("h"),
        QF.derive_date(QF.parse_iso_utc("s"), as_text=True).alias("d"),
        QF.days_before(QF.derive_date(QF.parse_iso_utc("s")), 3).alias("b"),
        QF.parse_timestamp(F.lit("8-2-2018 9:30")).alias("p"),
    ).first()
    assert (row.m, row.h, row.d, row.b, row.p) == (90.0, 1.5, "2025-03-01", dt.date(2025, 2, 26),
                                                   dt.datetime(2018, 2, 8, 9, 30))


def test_text_helpers(spark):
    # made-up markers with a tab, a no-break space and an ideographic space
    df = spark.createDataFrame([("\tIN",), ("In ",), ("　a  b\t c ",), (None,)], "s string")
    got = [tuple(r) for r in df.select(QF.normalize_text("s"), QF.collapse_space("s"), QF.text_or_empty("s")).collect()]
    assert got == [("in", "IN", "IN"), ("in", "In", "In"), ("a  b\t c", "a b c", "a  b\t c"), (None, None, "")]


def test_array_helpers(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "a array<string>")
    got = [tuple(r) for r in df.select(QF.array_count("a"), QF.array_to_text("a")).collect()]
    assert got == [(3, "a, b"), (0, ""), (None, "")]


def test_projection_blocks(spark):
    df = spark.createDataFrame([(1, ("x", ("cup",)), "In")], "id int, s struct<v:string, `a-b`:struct<u:string>>, `out/in` string")
    flat = T.flatten_paths(df, {"v": "s.v", "u": "s.a-b.u"})
    assert [tuple(r) for r in flat.collect()] == [("x", "cup")]
    renamed = T.rename_columns(df, {"out/in": "out_in", "absent": "nothing"})
    assert renamed.columns == ["id", "s", "out_in"]
    assert T.expand_struct(df, "s").columns == ["id", "out/in", "v", "a-b"]
    assert T.drop_columns(df, ["s"]).columns == ["id", "out/in"]
    assert T.filter_normalized_equals(renamed, "out_in").count() == 1
    conformed = T.conform_columns(df.select("id"), "id STRING, extra INT")
    assert [tuple(r) for r in conformed.collect()] == [("1", None)]


def test_trailing_days_and_range(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, d),) for d in range(1, 11)] + [(None,)], "date date")
    assert T.column_range(df, "date") == (dt.date(2025, 1, 1), dt.date(2025, 1, 10))
    assert sorted(r.date.day for r in T.filter_trailing_days(df, "date", 3).collect()) == [7, 8, 9, 10]


def test_aggregate_blocks(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", None, "y"), (None, 5, None)], "k string, v int, d string")
    summary = {r.k: tuple(r)[1:] for r in T.grouped_summary(df, ["k"], ["v"]).collect()}
    assert summary["a"] == (3, 4, 2.0, 1, 3) and summary[None] == (1, 5, 5.0, 5, 5)
    modes = {r.k: r.mode_d for r in T.grouped_mode(df, ["k"], "d").collect()}
    assert modes == {"a": "y", None: None}
    counts = {r.k: r.matching for r in T.conditional_count(df, ["k"], F.col("v") > 2).collect()}
    assert counts == {"a": 1, None: 1}
    stages = T.stage_row_counts({"all": df, "some": df.where("v > 1")})
    assert [tuple(r) for r in stages.collect()] == [("all", 4), ("some", 2)]
    assert [tuple(r) for r in T.table_row_counts({"t1": df, "t2": df.limit(1)}).collect()] == [("t1", 4), ("t2", 1)]
    days = spark.createDataFrame([(dt.date(2025, 1, 1), 30), (dt.date(2025, 1, 1), 31), (None, 5)], "date date, t int")
    assert [tuple(r) for r in T.daily_mean(days, "date", "t").collect()] == [(dt.date(2025, 1, 1), 30.5)]


def test_sort_and_top_blocks(spark):
    df = spark.createDataFrame([(d, v) for d, v in [(1, 5.0), (2, 7.0), (3, 7.0), (4, None), (5, 1.0)]], "d int, v double")
    assert [r.d for r in T.top_k(df, "v", "d", 2).orderBy("rank").collect()] == [2, 3]
    assert [r.d for r in T.bottom_k(df, "v", "d", 2).orderBy("rank").collect()] == [5, 1]
    assert [r.d for r in T.sort_rows(df, ["v"]).collect()] == [5, 1, 2, 3, 4]
    assert [r.d for r in T.sort_rows(df, ["v"], descending=True).collect()][0] == 4
    assert [r.d for r in T.preview_rows(df, 2, ["d"]).collect()] == [1, 2]


def test_file_scanners(spark, scratch):
    xml_dir = scratch / "xml_files"
    xml_dir.mkdir(exist_ok=True)
    (xml_dir / "a.xml").write_text('<nutrition><food><name>A</name><serving units="g">1</serving></food>'
                                   "<food><name>B</name></food></nutrition>", encoding="utf-8")
    foods = files.scan_xml_records(spark, str(xml_dir), "food", "name STRING, serving STRUCT<_VALUE: STRING, _units: STRING>")
    assert sorted((r.name, r.serving._units if r.serving else None) for r in foods.collect()) == [("A", "g"), ("B", None)]
    json_dir = scratch / "json_files"
    json_dir.mkdir(exist_ok=True)
    (json_dir / "a.json").write_text(json.dumps({"pets": [{"name": "Rex"}, {"name": "Tom", "birthYear": 2010}]}, indent=2))
    (json_dir / "b.json").write_text(json.dumps({"other": []}, indent=2))
    pets = files.scan_json_array(spark, str(json_dir), "pets", "name STRING, birthYear BIGINT")
    assert sorted(tuple(r) for r in pets.collect()) == [("Rex", None), ("Tom", 2010)]
    csv_path = scratch / "readings.csv"
    csv_path.write_text('temp,id,"room_id/id",noted_date,"out/in"\n30,a,r1,"8-2-2018 9:30",In\nx,b,r2,,Out\n')
    readings = files.scan_csv(spark, str(csv_path), {"id": "string", "room_id/id": "string", "temp": "int"})
    assert sorted(tuple(r) for r in readings.collect()) == [("a", "r1", 30), ("b", "r2", None)]


def test_bracketed_quantiles_equal_exact(spark):
    from quarry.operators.quantiles import exact_quantiles, exact_quantiles_bracketed

    # many distinct doubles, plus heavy ties and tiny inputs
    cases = [
        spark.range(0, 200_000).select((F.sin(F.col("id")) * 1000 + F.col("id") / 7).alias("x")),
        spark.range(0, 5000).select((F.col("id") % 3).cast("double").alias("x")),
        spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double"),
        spark.createDataFrame([(4.5,)], "x double"),
    ]
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    for df in cases:
        exact = exact_quantiles(df, "x", probs).first()
        # with room for three values the interval is narrowed until hardly anything is left to sort
        for got in (exact_quantiles_bracketed(df, "x", probs, accuracy=1000), exact_quantiles_bracketed(df, "x", probs, 100, gathered=3)):
            for i, value in enumerate(got):
                assert value == pytest.approx(exact[f"q_{i}"], rel=1e-12, abs=1e-9)


def test_day_first_time_with_a_final_line_break_is_rejected(spark):
    from quarry.functions.time import parse_day_first

    rows = spark.createDataFrame([("1-6-2025 10:00\n",), ("1-6-2025 10:00",)], "t string").select(parse_day_first("t").alias("t"))
    assert [r.t is None for r in rows.collect()] == [True, False]


def test_overwrite_mode_survives_parallel_loads(spark):
    from concurrent.futures import ThreadPoolExecutor

    from quarry.session import overwrite_mode

    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")

    def load(_):
        with overwrite_mode(spark, "static"):
            return spark.conf.get(key)

    try:
        with ThreadPoolExecutor(8) as pool:
            assert {m.lower() for m in pool.map(load, range(40))} == {"static"}
        assert spark.conf.get(key).lower() == "dynamic"
    finally:
        spark.conf.set(key, before)


def test_csv_without_breaks_in_fields_is_split_over_tasks(spark, scratch):
    path = scratch / "large.csv"
    path.write_text("id,name\n" + "".join(f'{i},"a, ""b"" {i}"\n' for i in range(20_000)))
    with SessionConf(spark, {"spark.sql.files.maxPartitionBytes": "65536", "spark.sql.files.openCostInBytes": "0"}):
        whole = files.scan_csv(spark, str(path), {"id": "int", "name": "string"})
        split = files.scan_csv(spark, str(path), {"id": "int", "name": "string"}, breaks_in_fields=False)
        parts = [f.groupBy(F.spark_partition_id()).count().count() for f in (whole, split)]
        assert parts[0] == 1 and parts[1] > 3
        assert sorted(split.collect()) == sorted(whole.collect()) and split.count() == 20_000


@pytest.mark.parametrize("warehouse", ["/mnt/shared/warehouse", "file:/mnt/shared/warehouse/", "hdfs://store/warehouse"])
def test_workspace_follows_the_warehouse_on_a_cluster(warehouse):
    cluster = SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert workspace_root(cluster) == warehouse.rstrip("/") + "/quarry"
