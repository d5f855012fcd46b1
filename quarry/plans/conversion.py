"""What sessions and recommendations bring in: purchases joined with their sessions, users and lists.

Events name their session through ``event_sessions_src``, where the first link of an event counts. A session
or a user may hold a large part of all events, so events are summed per session before they meet the
sessions, or joined with hot sessions by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_iso_utc
from quarry.operators.asof import latest_at
from quarry.operators.dedup import keep_first
from quarry.operators.skew import join_per_key
from quarry.plans import replication
from quarry.session import checkpoint_dir
from quarry.sources import read_table


def linked_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The replicated events with the ``session_id`` that their first link names; others are left out."""
    links = keep_first(read_table(spark, source_dir, "event_sessions_src"), "event_id", "link_id")
    return replication.events(spark, source_dir).join(
        links.where(F.col("session_id").isNotNull()).select("event_id", "session_id"), "event_id")


def _user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return replication.sessions(spark, source_dir).where(F.col("user_id").isNotNull()).select("session_id", "user_id")


def user_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sessions, their events and purchases, sessions with a purchase, their share, and revenue."""
    bought = F.col("event_type") == "purchase"
    per_session = linked_events(spark, source_dir).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.col("amount").cast("decimal(18,2)"))).alias("revenue"))
    users = _user_sessions(spark, source_dir).join(per_session, "session_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buying_sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    return users.select("user_id", "sessions", "events", "purchases", "buying_sessions",
                        (F.col("buying_sessions") / F.col("sessions")).alias("conversion_rate"), "revenue")


def purchase_recommendation_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase with the recommendation list its buyer had then, and the product's place in that list."""
    checkpoint_dir(spark)
    purchases = (linked_events(spark, source_dir).where((F.col("event_type") == "purchase") & F.col("timestamp").isNotNull())
                 .select("event_id", "session_id", "product_id", "amount", F.col("timestamp").alias("purchased_at")).checkpoint())
    buyers = purchases.groupBy("session_id").agg(F.count(F.lit(1)).alias("rows")).join(_user_sessions(spark, source_dir), "session_id")
    bought = join_per_key(purchases, buyers, ["session_id"], purchases.count())
    lists = read_table(spark, source_dir, "user_recommendations_src").select(
        "user_id", parse_iso_utc("last_updated").alias("purchased_at"), F.col("_id").alias("list_id"), "recommended_products")
    place = F.array_position("recommended_products", F.col("product_id")).cast("int")
    return (latest_at(bought, lists, "user_id", "purchased_at", "list_id", ["list_id", "recommended_products"])
            .select("event_id", "user_id", "product_id", "amount", "purchased_at", "list_id",
                    F.when(place > 0, place).alias("position")))


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week in which users first came and week since then: the cohort's users and those who had a session.

    Sessions are first reduced to one row per user and week.
    """
    checkpoint_dir(spark)
    weeks = (replication.sessions(spark, source_dir).where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
             .select("user_id", F.to_date(F.date_trunc("week", "start_time")).alias("week")).distinct().checkpoint())
    firsts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    cohorts = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (weeks.join(firsts, "user_id").groupBy("cohort_week", since.alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    last = weeks.agg(F.max("week")).first()[0]
    number = F.sequence(F.lit(0), (F.datediff(F.lit(last), "cohort_week") / 7).cast("int"))
    return (cohorts.withColumn("week_number", F.explode(number)).join(active, ["cohort_week", "week_number"], "left")
            .withColumn("active_users", F.coalesce("active_users", F.lit(0).cast("long")))
            .select("cohort_week", "week_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))
