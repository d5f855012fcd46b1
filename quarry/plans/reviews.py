"""Review moderation and recommendation analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import collapse_space, micros_between, parse_iso_utc
from quarry.functions.time import MICROS_PER_HOUR
from quarry.operators.quantiles import group_quantiles
from quarry.plans import replication
from quarry.plans.replication import MODERATION_QUEUE, USER_RECOMMENDATIONS
from quarry.sources import read_table


def review_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per (flag, status); reviews with NULL or empty flags count under ``none``.

    NULL elements are not flags; a repeated flag counts once per review.
    """
    docs = replication.first_documents(spark, source_dir, MODERATION_QUEUE)
    present = F.array_compact(F.array_distinct("flags"))
    flags = F.when(F.coalesce(F.size(present), F.lit(0)) > 0, present).otherwise(F.array(F.lit("none")))
    exploded = docs.select(F.explode(flags).alias("flag"), "moderation_status")
    return exploded.groupBy("flag", "moderation_status").agg(F.count(F.lit(1)).cast("long").alias("reviews"))


def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: reviews, mean rating, outcome counts and distinct reviewers."""
    rows = replication.reviews(spark, source_dir)
    status = F.col("moderation_status")
    per_user = rows.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count_if(status == "approved").alias("approved"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status == "pending").alias("pending"),
    )
    out = per_user.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.sum("approved").cast("long").alias("approved"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum("pending").cast("long").alias("pending"),
        F.count("user_id").cast("long").alias("reviewers"),
    )
    return out.select("product_id", "reviews",
                      F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
                      "approved", "rejected", "pending", "reviewers")


def duplicate_review_texts(spark: SparkSession, source_dir: str, min_users: int = 3) -> DataFrame:
    """Normalized review texts posted by ``min_users`` or more distinct users."""
    docs = replication.first_documents(spark, source_dir, MODERATION_QUEUE).where(F.col("review_text").isNotNull())
    texts = docs.select(F.lower(collapse_space("review_text")).alias("normalized_text"), "user_id",
                        "moderation_status").where(F.length("normalized_text") > 0)
    per_user = texts.groupBy("normalized_text", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("moderation_status") == "rejected").alias("rej"))
    out = per_user.groupBy("normalized_text").agg(
        F.count("user_id").cast("long").alias("users"),
        F.sum("n").cast("long").alias("reviews"),
        F.sum("rej").cast("long").alias("rejected"),
    )
    return out.where(F.col("users") >= min_users)


def recommendation_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users are recommended each product, how often, and at what mean 1-based position."""
    docs = replication.first_documents(spark, source_dir, USER_RECOMMENDATIONS)
    items = (docs.select("user_id", F.posexplode("recommended_products").alias("pos", "product_id"))
             .where(F.col("product_id").isNotNull()))
    per_user = items.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"),
                                                          F.sum(F.col("pos") + 1).alias("pos_sum"))
    out = per_user.groupBy("product_id").agg(
        F.count("user_id").cast("long").alias("users"),
        F.sum("n").cast("long").alias("mentions"),
        F.sum("pos_sum").alias("pos_sum"),
    )
    return out.select("product_id", "users", "mentions", (F.col("pos_sum") / F.col("mentions")).alias("avg_position"))


def moderation_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission day: reviews, decided and waiting ones, and hours until the first decision.

    Median and 95th percentile are exact. Repeated and reversed decisions count for nothing after the first.
    """
    first = (read_table(spark, source_dir, "moderation_decisions_src").groupBy("review_id")
             .agg(F.min(parse_iso_utc("decided_at")).alias("decided_at")))
    rows = (replication.reviews(spark, source_dir).where(F.col("submitted_at").isNotNull())
            .select("review_id", "submitted_at", F.to_date("submitted_at").alias("day")).join(first, "review_id", "left")
            .select("review_id", "day", (micros_between("submitted_at", "decided_at") / float(MICROS_PER_HOUR)).alias("hours")))
    days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("reviews"), F.count("hours").alias("decided"), F.max("hours").alias("max_hours"))
    return (days.join(group_quantiles(rows, "day", "hours", [0.5, 0.95]).drop("n"), "day", "left")
            .select("day", "reviews", "decided", (F.col("reviews") - F.col("decided")).alias("waiting"),
                    F.col("q_0").alias("median_hours"), F.col("q_1").alias("p95_hours"), "max_hours"))
