"""Sensor health and outlook per room: silences in the readings, and next week's temperatures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_day_first
from quarry.plans.sensor import room_daily_temperature
from quarry.session import checkpoint_dir
from quarry.sources import read_iot_readings

#: A room's own deviation counts fully only with many days; this many neutral days are added to it.
NEUTRAL_DAYS = 20


def room_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per room: readings, first and last one, days in between without any, and the longest silence.

    Readings are reduced to one row per room and minute, then to a summary of each room's day (first and last minute,
    longest gap inside). Days are then joined in order, so a busy room is never sorted as a whole.
    """
    minutes = (read_iot_readings(spark, source_dir)
               .select("room_id", parse_day_first("noted_date").alias("at")).where("room_id is not null and at is not null")
               .groupBy("room_id", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("at")))

    def gap(before: str, after: str):
        """Sorts the longest gap first, then the earliest."""
        length = F.timestamp_diff("MINUTE", F.col(before), F.col(after))
        return F.when(length > 0, F.struct((-length).alias("minus_minutes"), F.col(before).alias("start")))

    in_day = Window.partitionBy("room_id", "day").orderBy("at")
    days = (minutes.withColumn("before", F.lag("at").over(in_day)).groupBy("room_id", "day")
            .agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.min(gap("before", "at")).alias("inside")))
    between = Window.partitionBy("room_id").orderBy("day")
    rooms = (days.withColumn("before", F.lag("last").over(between)).groupBy("room_id")
             .agg(F.sum("n").alias("readings"), F.min("first").alias("first_reading"), F.max("last").alias("last_reading"),
                  F.count(F.lit(1)).alias("days"), F.least(F.min("inside"), F.min(gap("before", "first"))).alias("gap")))
    return rooms.select("room_id", "readings", "first_reading", "last_reading",
                        (F.datediff("last_reading", "first_reading") + 1 - F.col("days")).alias("silent_days"),
                        (-F.col("gap.minus_minutes")).alias("longest_gap_minutes"), F.col("gap.start").alias("gap_start"))


def room_temperature_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per room, the forecast and actual mean temperature of the last week, and the forecast of the next one.

    Two forecasts compete: the room's mean so far, which suits steady weather, and the level of all rooms over the
    last seven days plus the room's usual deviation from the others, which follows the season. Whichever came
    closer in the week before the forecast's start is used. Each forecast rests only on days up to its start.
    """
    checkpoint_dir(spark)
    daily = room_daily_temperature(spark, source_dir).where("room_id is not null").select("room_id", "date", "readings", "avg_temp").checkpoint()
    end = daily.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    starts = [end - dt.timedelta(days=days) for days in (14, 7, 0)]
    overall = (F.sum(F.col("avg_temp") * F.col("readings")) / F.sum("readings"))
    known = (daily.join(daily.groupBy("date").agg(overall.alias("all_rooms")), "date")
             .withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts]))).where("date <= start"))
    recent = known.where(F.datediff("start", "date") < 7).groupBy("start").agg(overall.alias("level"))
    rooms = (known.groupBy("room_id", "start")
             .agg(F.avg("avg_temp").alias("steady"), (F.sum(F.col("avg_temp") - F.col("all_rooms")) / (F.count(F.lit(1)) + NEUTRAL_DAYS)).alias("own"))
             .join(recent, "start", "left")
             .select("room_id", "start", "steady", F.coalesce(F.col("level") + F.col("own"), "steady").alias("seasonal")))
    weeks = (rooms.withColumn("date", F.explode(F.sequence(F.date_add("start", 1), F.date_add("start", 7))))
             .join(daily.select("room_id", "date", F.col("avg_temp").alias("actual")), ["room_id", "date"], "left").checkpoint())
    closer = {row.start: row.steady < row.seasonal for row in weeks.where("actual is not null").groupBy("start").agg(
        *[F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name) for name in ("steady", "seasonal")]).collect()}
    steady_from = [start for before, start in zip(starts, starts[1:]) if closer.get(before)]
    forecast = F.when(F.col("start").isin(steady_from), F.col("steady")).otherwise(F.col("seasonal")) if steady_from else F.col("seasonal")
    qualified = rooms.where(F.col("start") == F.lit(starts[1])).select("room_id")
    return (weeks.where(F.col("start") > F.lit(starts[0])).join(qualified, "room_id", "left_semi")
            .select("room_id", "date", "actual", forecast.alias("forecast")))
