"""Session analytics: page views, popular pages and actions, daily device usage, return
intervals, the conversion funnel, and a per-user profile across collections.

All inputs are the first document per key (smallest ``_id``). Distinct counts are computed as two
aggregates (first by the finer key, then by the reporting key) instead of ``countDistinct``, so
each stage is a plain partial aggregate and a hot page or user collapses map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import minutes_between, parse_iso_utc
from quarry.operators.ranking import top_k
from quarry.operators.sequence import sequence_within_groups
from quarry.plans import replication
from quarry.plans.replication import MODERATION_QUEUE, SUPPORT_TICKETS, USER_RECOMMENDATIONS, USER_SESSIONS

FUNNEL_STEPS = ("login", "view_product", "add_to_cart", "checkout")


def _first_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return replication.first_documents(spark, source_dir, USER_SESSIONS)


def session_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visited page with its 1-based position; NULL or empty lists give no rows."""
    docs = _first_sessions(spark, source_dir)
    return docs.select(
        "session_id",
        F.posexplode("pages_visited").alias("pos", "page"),
        "user_id",
        parse_iso_utc("start_time").alias("start_time"),
    ).select("session_id", (F.col("pos") + 1).cast("int").alias("position"), "page", "user_id", "start_time")


def popular_session_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: list elements equal to it, sessions containing it, distinct users among those."""
    docs = _first_sessions(spark, source_dir)
    visits = (docs.select("session_id", "user_id", F.explode("pages_visited").alias("page"))
              .where(F.col("page").isNotNull()))
    per_session = visits.groupBy("page", "session_id", "user_id").agg(F.count(F.lit(1)).alias("v"))
    per_user = per_session.groupBy("page", "user_id").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("s"))
    return per_user.groupBy("page").agg(
        F.sum("v").cast("long").alias("visits"),
        F.sum("s").cast("long").alias("sessions"),
        F.count("user_id").cast("long").alias("users"),
    )


def popular_session_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (action, device): sessions naming the action (once per session) and distinct users."""
    docs = _first_sessions(spark, source_dir)
    named = (docs.select("session_id", "user_id", "device", F.explode(F.array_distinct("actions")).alias("action"))
             .where(F.col("action").isNotNull()))
    per_user = named.groupBy("action", "device", "user_id").agg(F.count(F.lit(1)).alias("s"))
    return per_user.groupBy("action", "device").agg(
        F.sum("s").cast("long").alias("sessions"),
        F.count("user_id").cast("long").alias("users"),
    )


def device_daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of ``start_time`` and device: sessions, distinct users, mean duration."""
    rows = replication.sessions(spark, source_dir).withColumn("day", F.to_date("start_time"))
    per_user = rows.groupBy("day", "device", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("session_duration_minutes").alias("dur_sum"),
        F.count("session_duration_minutes").alias("dur_n"),
    )
    out = per_user.groupBy("day", "device").agg(
        F.sum("n").cast("long").alias("sessions"),
        F.count("user_id").cast("long").alias("users"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
    )
    return out.select("day", "device", "sessions", "users",
                      F.when(F.col("dur_n") > 0, F.col("dur_sum") / F.col("dur_n")).alias("avg_duration_minutes"))


def user_session_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each session's place in its user's history and the minutes since the previous start.

    Sessions are ordered by ``start_time`` then ``session_id`` within a user. Numbering uses the
    range-partitioned scan of ``quarry.operators.sequence``, so a user with a large share of all
    sessions is spread over several tasks instead of being sorted in one.
    """
    rows = (replication.sessions(spark, source_dir)
            .where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
            .select("session_id", "user_id", "start_time"))
    numbered = sequence_within_groups(rows, "user_id", ["start_time", "session_id"], ["session_id", "start_time"])
    return numbered.select(
        "session_id",
        "user_id",
        "start_time",
        F.col("seq").cast("long").alias("session_number"),
        F.col("prev_session_id").alias("previous_session_id"),
        minutes_between(F.col("prev_start_time"), F.col("start_time")).alias("minutes_since_previous"),
    )


def session_funnel(spark: SparkSession, source_dir: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per device, sessions whose actions contain every step up to k (any order), for each k."""
    docs = _first_sessions(spark, source_dir)
    reached = []
    condition = F.lit(True)
    for step in steps:
        condition = condition & F.coalesce(F.array_contains("actions", step), F.lit(False))
        reached.append(F.count_if(condition).alias(f"step_{len(reached) + 1}"))
    per_device = docs.groupBy("device").agg(*reached)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_number"), F.lit(step).alias("step"),
                 F.col(f"step_{i + 1}").cast("long").alias("sessions"))
        for i, step in enumerate(steps)
    ])).alias("r")
    return per_device.select("device", rows).select("device", "r.step_number", "r.step", "r.sessions")


def user_profile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user across sessions, tickets, reviews and recommendations.

    The four collections are projected onto one shape and unioned, so the whole profile is a single
    aggregate by ``user_id`` (one shuffle, map-side combined) rather than a chain of outer joins.
    """
    zero = F.lit(0)
    null_int, null_ts = F.lit(None).cast("int"), F.lit(None).cast("timestamp_ntz")

    def shape(df, sessions=zero, tickets=zero, open_tickets=zero, reviews=zero, rejected=zero,
              rec=null_int, seen=null_ts):
        return df.select("user_id", sessions.alias("sessions"), tickets.alias("tickets"),
                         open_tickets.alias("open_tickets"), reviews.alias("reviews"),
                         rejected.alias("rejected_reviews"), rec.alias("recommended_count"), seen.alias("last_seen"))

    one = F.lit(1)
    sessions = shape(replication.first_documents(spark, source_dir, USER_SESSIONS), sessions=one,
                     seen=parse_iso_utc("start_time"))
    tickets = shape(replication.first_documents(spark, source_dir, SUPPORT_TICKETS), tickets=one,
                    open_tickets=F.col("status").isin("open", "in_progress").cast("int"))
    reviews = shape(replication.first_documents(spark, source_dir, MODERATION_QUEUE), reviews=one,
                    rejected=(F.col("moderation_status") == "rejected").cast("int"))
    recs = shape(replication.first_documents(spark, source_dir, USER_RECOMMENDATIONS),
                 rec=F.when(F.col("recommended_products").isNotNull(), F.size("recommended_products")).cast("int"))
    union = reduce(DataFrame.unionByName, [sessions, tickets, reviews, recs]).where(F.col("user_id").isNotNull())
    return union.groupBy("user_id").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum(F.coalesce("open_tickets", zero)).cast("long").alias("open_tickets"),
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum(F.coalesce("rejected_reviews", zero)).cast("long").alias("rejected_reviews"),
        F.max("recommended_count").alias("recommended_count"),
        F.max("last_seen").alias("last_seen"),
    )


def session_page_paths(spark: SparkSession, source_dir: str, length: int = 3, k: int = 20) -> DataFrame:
    """The k most frequent paths of ``length`` consecutive page visits within sessions.

    Paths are cut from each session's page list by index (no self-join); a path holding a NULL
    element is left out. Per path: ``occurrences`` (windows equal to it), ``sessions`` and
    distinct non-NULL ``users``; ranked by occurrences, ties to the path text that sorts first.
    Counting is two partial aggregates, so a hot path such as one through the home page collapses
    map-side.
    """
    docs = _first_sessions(spark, source_dir)
    pages = F.col("pages_visited")
    starts = F.sequence(F.lit(1), F.size(pages) - length + 1)
    windows = F.when(F.size(pages) >= length, F.transform(starts, lambda i: F.slice(pages, i, length)))
    paths = (docs.select("session_id", "user_id", F.explode(windows).alias("w"))
             .where(F.forall("w", lambda x: x.isNotNull()))
             .select("session_id", "user_id", F.array_join("w", " > ").alias("path")))
    per_session = paths.groupBy("path", "session_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_session.groupBy("path", "user_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("s"))
    counts = per_user.groupBy("path").agg(F.sum("n").cast("long").alias("occurrences"),
                                          F.sum("s").cast("long").alias("sessions"),
                                          F.count("user_id").cast("long").alias("users"))
    ranked = top_k(counts, [F.col("occurrences").desc(), F.col("path").asc()], k)
    return ranked.select("rank", "path", "occurrences", "sessions", "users")
