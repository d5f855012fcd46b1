"""Sensor cleaning and temperature analytics over the ``iot_readings`` export.

The cleaning rule, shared by every job here:

1. *Indoor*: ``out_in`` stripped of surrounding Unicode white space and lower-cased equals ``in``.
   The stored text is kept as read.
2. *Trim*: among indoor rows, keep ``p5 <= temp <= p95`` where p5/p95 are the exact, linearly
   interpolated quantiles of the non-NULL indoor temperatures. NULL temperatures are removed.
3. *Date*: parse the day-first ``noted_date``; rows whose time does not parse are rejected, the
   rest get ``date``, the calendar day.

Plan shape: the bounds are one partial aggregate over the ``temp`` column of indoor rows (a
value -> count map, a few hundred entries), collected as two scalars; the trim is then a literal
range predicate. Everything after that is a map-side-combined aggregate by day, room or hour.
Repeated rows are kept and counted each time, as the export delivers them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions import mean_half_even, normalize_text, parse_day_first
from quarry.operators.quantiles import QuantileBounds, exact_quantiles, quantile_bounds, within_bounds
from quarry.operators.ranking import rank_within, top_and_bottom_k
from quarry.session import source_tag, workspace_path
from quarry.sinks.files import CSV_OPTIONS, write_parquet
from quarry.sources import read_iot_readings

CLEAN_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in", "date"]
RAW_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]


def is_indoor(marker: str = "out_in"):
    return normalize_text(marker) == "in"


def indoor_readings(raw: DataFrame) -> DataFrame:
    """Rows whose marker normalizes to ``in``; NULL and other markers drop out."""
    return raw.where(is_indoor())


def indoor_bounds(indoor: DataFrame, lower: float = 0.05, upper: float = 0.95) -> QuantileBounds:
    return quantile_bounds(indoor.select("temp"), "temp", lower, upper)


def date_readings(trimmed: DataFrame) -> DataFrame:
    """Parse ``noted_date`` and add ``date``; rows whose time does not parse are left out."""
    parsed = trimmed.withColumn("noted_date", parse_day_first("noted_date"))
    return (parsed.where(F.col("noted_date").isNotNull())
            .withColumn("date", F.to_date("noted_date"))
            .select(*CLEAN_COLUMNS))


def cleaned_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned indoor readings as a lazy DataFrame (the bounds are computed eagerly)."""
    indoor = indoor_readings(read_iot_readings(spark, source_dir))
    bounds = indoor_bounds(indoor)
    return date_readings(indoor.where(within_bounds("temp", bounds)))


# ---------------------------------------------------------------------------------------------
# The cleaning job, with its saved stages


@dataclass
class CleaningRun:
    """What one run of the cleaning job did: where each stage is and how many rows it holds."""

    output_dir: str
    p5: float | None
    p95: float | None
    counts: dict[str, int] = field(default_factory=dict)
    first_date: object = None
    last_date: object = None

    def path(self, stage: str) -> str:
        return f"{self.output_dir}/{stage}"


STAGES = ("read", "indoor", "trimmed", "removed", "dated", "rejected")


def default_output(spark: SparkSession, job: str, source_dir: str) -> str:
    return workspace_path(spark, "sensor", job, source_tag(source_dir))


def run_cleaning(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> CleaningRun:
    """Clean the readings, saving each stage under ``output_dir``.

    Three passes over data, each writing one stage:

    1. the export -> ``indoor`` (observing the rows read and kept);
    2. the ``temp`` column of ``indoor`` -> the exact p5/p95 bounds (a partial aggregate);
    3. ``indoor`` -> ``trimmed``, written once and partitioned by the time-parse outcome, so
       ``trimmed/outcome=dated`` is the dated stage and ``trimmed/outcome=rejected`` the quarantine
       of rows whose reading time does not parse. The first and last day come from observed
       metrics of this write, not from another scan.

    A one-row ``report`` holds p5, p95, the row count of every stage and the date range. Later
    stages read earlier ones back from storage, so a lost executor never recomputes the export scan.
    """
    out = output_dir or default_output(spark, "clean_readings", source_dir)
    raw = read_iot_readings(spark, source_dir)

    read_obs, indoor_obs = Observation("read"), Observation("indoor")
    indoor = (raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
              .where(is_indoor())
              .observe(indoor_obs, F.count(F.lit(1)).alias("rows")))
    write_parquet(indoor, f"{out}/indoor")

    indoor_saved = spark.read.parquet(f"{out}/indoor")
    bounds = indoor_bounds(indoor_saved)

    parsed = parse_day_first("noted_date")
    trimmed = (indoor_saved.where(within_bounds("temp", bounds))
               .withColumn("noted_at", parsed)
               .withColumn("date", F.to_date("noted_at"))
               .withColumn("outcome", F.when(F.col("noted_at").isNotNull(), F.lit("dated")).otherwise(F.lit("rejected"))))
    trimmed_obs = Observation("trimmed")
    trimmed = trimmed.observe(
        trimmed_obs,
        F.count(F.lit(1)).alias("rows"),
        F.count("noted_at").alias("dated"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    write_parquet(trimmed, f"{out}/trimmed", partition_by=["outcome"])

    t = trimmed_obs.get
    counts = {
        "read": read_obs.get["rows"],
        "indoor": indoor_obs.get["rows"],
        "trimmed": t["rows"],
        "dated": t["dated"],
    }
    counts["removed"] = counts["indoor"] - counts["trimmed"]
    counts["rejected"] = counts["trimmed"] - counts["dated"]
    run = CleaningRun(out, bounds.lower, bounds.upper, counts, t["first_date"], t["last_date"])
    report = spark.createDataFrame(
        [(*[run.counts[k] for k in STAGES], run.p5, run.p95, run.first_date, run.last_date)],
        "read long, indoor long, trimmed long, removed long, dated long, rejected long, "
        "p5 double, p95 double, first_date date, last_date date")
    write_parquet(report.coalesce(1), f"{out}/report")
    return run


def dated_stage(spark: SparkSession, run: CleaningRun) -> DataFrame:
    """The dated rows of a cleaning run: ``id, room_id, noted_date, temp, out_in, date``."""
    rows = spark.read.parquet(run.path("trimmed")).where(F.col("outcome") == "dated")
    return rows.select("id", "room_id", F.col("noted_at").alias("noted_date"), "temp", "out_in", "date")


def quarantine_stage(spark: SparkSession, run: CleaningRun) -> DataFrame:
    """Trimmed rows whose reading time does not parse, as read."""
    rows = spark.read.parquet(run.path("trimmed")).where(F.col("outcome") == "rejected")
    return rows.select(*RAW_COLUMNS)


def clean_readings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the cleaning job and return its dated stage: ``id, room_id, noted_date, temp, out_in, date``."""
    return dated_stage(spark, run_cleaning(spark, source_dir, output_dir))


def daily_means(cleaned: DataFrame) -> DataFrame:
    """``date, readings, avg_temp`` with the mean rounded half to even on the exact sum/count."""
    agg = cleaned.groupBy("date").agg(F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("total"))
    return agg.select("date", "readings", mean_half_even("total", "readings").alias("avg_temp"))


def extreme_days(readings: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest and k coldest days of cleaned readings: ``list, rank, date, avg_temp``.

    Days are ranked by the mean rounded half to even; equal values go to the earlier date first in
    both lists.
    """
    return top_and_bottom_k(daily_means(readings), "avg_temp", "date", k).select("list", "rank", "date", "avg_temp")


def temperature_extremes(spark: SparkSession, source_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """End-to-end sensor job: clean (saving stages), average per day, report the k hottest and
    k coldest days, and write both lists as CSV files next to the stages.

    Returns ``list, rank, date, avg_temp``; equal rounded means go to the earlier date first.
    The CSV folder holds one file per list (``extremes_csv/list=hottest`` and ``list=coldest``),
    each with ``date, avg_temp`` in rank order.
    """
    out = output_dir or default_output(spark, "temperature_extremes", source_dir)
    run = run_cleaning(spark, source_dir, out)
    write_parquet(extreme_days(dated_stage(spark, run), k).coalesce(1), f"{out}/extremes")
    extremes = spark.read.parquet(f"{out}/extremes")
    lists = extremes.repartition(1).sortWithinPartitions("list", "rank").select("list", "date", "avg_temp")
    lists.write.mode("overwrite").partitionBy("list").options(**CSV_OPTIONS).csv(f"{out}/extremes_csv")
    return extremes


# ---------------------------------------------------------------------------------------------
# Analytics over the cleaned rows (no stages saved)


def temperature_percentile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p5 and p95 of indoor temperature and the number of values they are taken over."""
    indoor = indoor_readings(read_iot_readings(spark, source_dir))
    q = exact_quantiles(indoor, "temp", (0.05, 0.95))
    return q.select(F.col("q_0").cast("double").alias("p5"), F.col("q_1").cast("double").alias("p95"),
                    F.col("n").cast("long").alias("indoor_values"))


def temperature_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each cleaning stage, from one conditional-count pass after the bounds pass."""
    raw = read_iot_readings(spark, source_dir)
    indoor = is_indoor()
    bounds = indoor_bounds(raw.where(indoor))
    kept = indoor & within_bounds("temp", bounds)
    dated = kept & parse_day_first("noted_date").isNotNull()
    counts = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(indoor).alias("indoor"),
        F.count_if(kept).alias("trimmed"),
        F.count_if(dated).alias("dated"),
    )
    counts = counts.select(
        "read", "indoor", "trimmed",
        (F.col("indoor") - F.col("trimmed")).alias("removed"),
        "dated",
        (F.col("trimmed") - F.col("dated")).alias("rejected"),
    )
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("row_count")) for s in STAGES
    ])).alias("s"))
    return stacked.select("s.stage", "s.row_count")


def readings_date_range(spark: SparkSession, source_dir: str, reload_days: int = 3) -> DataFrame:
    """First and last day of the cleaned readings and the reload cutoff (last day minus 3)."""
    cleaned = cleaned_readings(spark, source_dir)
    span = cleaned.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return span.select("first_date", "last_date", F.date_sub("last_date", reload_days).alias("reload_cutoff"))


def daily_mean_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cleaned indoor temperature for every day with readings."""
    return daily_means(cleaned_readings(spark, source_dir))


def room_daily_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per room (as read; NULL is a group) and day: count, min, max and unrounded mean."""
    cleaned = cleaned_readings(spark, source_dir)
    return cleaned.groupBy("room_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
    )


def daily_in_out_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, indoor and outdoor mean side by side, over untrimmed rows with a valid time."""
    raw = read_iot_readings(spark, source_dir)
    marker = normalize_text("out_in")
    rows = (raw.withColumn("ts", parse_day_first("noted_date"))
            .where(F.col("ts").isNotNull() & F.col("temp").isNotNull() & marker.isin("in", "out"))
            .select(F.to_date("ts").alias("date"), marker.alias("side"), "temp"))
    inside, outside = F.col("side") == "in", F.col("side") == "out"
    return rows.groupBy("date").agg(
        F.count_if(inside).alias("indoor_readings"),
        F.avg(F.when(inside, F.col("temp"))).alias("indoor_avg"),
        F.count_if(outside).alias("outdoor_readings"),
        F.avg(F.when(outside, F.col("temp"))).alias("outdoor_avg"),
    )


def hourly_temperature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cleaned indoor temperature by hour of day (0-23) over the whole period."""
    cleaned = cleaned_readings(spark, source_dir)
    return (cleaned.groupBy(F.hour("noted_date").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp")))


def rejection_reasons(raw: DataFrame) -> DataFrame:
    """One row per (input row, failed check): ``marker``, ``temp`` or ``time``."""
    marker_ok = normalize_text("out_in").isin("in", "out")
    checks = F.array(
        F.when(~F.coalesce(marker_ok, F.lit(False)), F.lit("marker")),
        F.when(F.col("temp").isNull(), F.lit("temp")),
        F.when(parse_day_first("noted_date").isNull(), F.lit("time")),
    )
    failed = F.filter(checks, lambda r: r.isNotNull())
    return raw.select(*RAW_COLUMNS, F.explode(failed).alias("reason"))


def reject_bad_readings(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the quarantine list of unusable sensor rows and return it (a map-only job)."""
    out = output_dir or default_output(spark, "reject_bad_readings", source_dir)
    write_parquet(rejection_reasons(read_iot_readings(spark, source_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids on two or more rows, with copies and distinct whole-row versions (NULLs equal).

    Two aggregates: first by the whole row (map-side combine collapses verbatim copies, so a hot
    id never reaches one task as raw rows), then by id over the distinct versions.
    """
    raw = read_iot_readings(spark, source_dir)
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_id.where(F.col("copies") >= 2).select("id", F.col("copies").cast("long"),
                                                     F.col("distinct_versions").cast("long"))


def room_extreme_days(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each room's k hottest days by rounded mean; equal means go to the earlier date."""
    cleaned = cleaned_readings(spark, source_dir).where(F.col("room_id").isNotNull())
    per_day = (cleaned.groupBy("room_id", "date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total"))
               .select("room_id", "date", mean_half_even("total", "n").alias("avg_temp")))
    ranked = rank_within(per_day, ["room_id"], [F.col("avg_temp").desc(), F.col("date").asc()], k)
    return ranked.select("room_id", "rank", "date", "avg_temp")


def readings_rolling_mean(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean per day with readings, weighting every row once.

    Each day's (count, sum) is sent to the ``days`` dates whose window contains it, then summed per
    date: a distributed aggregate over at most ``days`` rows per day, with no single-partition window.
    """
    daily = (cleaned_readings(spark, source_dir)
             .groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total")))
    spread = daily.select(F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("target"),
                          "n", "total")
    windows = spread.groupBy("target").agg(F.sum("n").alias("readings_7d"), F.sum("total").alias("total_7d"))
    present = daily.select(F.col("date").alias("target"))
    return (windows.join(present, "target", "left_semi")
            .select(F.col("target").alias("date"), F.col("readings_7d").cast("long"),
                    (F.col("total_7d") / F.col("readings_7d")).alias("avg_temp_7d")))


def room_temperature_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Room-days whose mean departs unusually from that day's mean over all rooms.

    For each (room, day) of cleaned readings: ``deviation`` = room mean minus the day's mean over
    all rooms' readings. ``sigma`` is the sample standard deviation of a room's deviations over its days;
    a room-day is reported when ``|deviation| > threshold * sigma``, so a room that is always too hot
    shows up as well (rooms with fewer than three days or no spread are skipped). Returns ``room_id, date,
    room_mean, day_mean, deviation, z_score``.

    Three partial aggregates (room-day, day, room) joined on their small keys; a busy room only
    adds rows to its own partial sums.
    """
    cleaned = cleaned_readings(spark, source_dir).where(F.col("room_id").isNotNull())
    room_day = cleaned.groupBy("room_id", "date").agg(F.avg("temp").alias("room_mean"))
    day = cleaned.groupBy("date").agg(F.avg("temp").alias("day_mean"))
    dev = room_day.join(day, "date").withColumn("deviation", F.col("room_mean") - F.col("day_mean"))
    spread = dev.groupBy("room_id").agg(F.count(F.lit(1)).alias("days"), F.stddev_samp("deviation").alias("sigma"))
    scored = (dev.join(spread.where((F.col("days") >= 3) & (F.col("sigma") > 0)), "room_id")
              .withColumn("z_score", F.col("deviation") / F.col("sigma")))
    return (scored.where(F.abs("z_score") > threshold)
            .select("room_id", "date", "room_mean", "day_mean", "deviation", "z_score"))
