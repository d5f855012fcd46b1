"""Support-ticket analytics: the message child table, first-response times and daily intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import minutes_between, parse_iso_utc
from quarry.operators.sequence import sequence_within_groups
from quarry.plans import replication
from quarry.plans.replication import SUPPORT_TICKETS
from quarry.sources import read_collection


def ticket_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per message of the first document per ticket, with its 1-based index."""
    docs = replication.first_documents(spark, source_dir, SUPPORT_TICKETS)
    exploded = docs.select("ticket_id", F.posexplode("messages").alias("pos", "m"))
    return exploded.select(
        "ticket_id",
        (F.col("pos") + 1).cast("int").alias("message_index"),
        F.col("m.sender").alias("sender"),
        F.col("m.message").alias("message"),
        parse_iso_utc(F.col("m.timestamp")).alias("sent_at"),
    )


def first_responses(docs):
    """Per ticket document: status, issue type, creation time, the earliest message sent by
    ``support`` and the exact minutes to it, computed inside the document with array functions
    (no explode, no shuffle)."""
    replies = F.filter("messages", lambda m: m["sender"] == "support")
    first = F.array_min(F.transform(replies, lambda m: parse_iso_utc(m["timestamp"])))
    rows = docs.select("ticket_id", "status", "issue_type", first.alias("first_response_at"),
                       parse_iso_utc("created_at").alias("created"))
    return rows.withColumn("first_response_minutes", minutes_between("created", "first_response_at"))


def ticket_first_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from creation to the first message sent by ``support``, per ticket."""
    docs = replication.first_documents(spark, source_dir, SUPPORT_TICKETS)
    return first_responses(docs).select("ticket_id", "status", "issue_type", "first_response_at",
                                        "first_response_minutes")


def daily_ticket_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets opened per day and issue type, and how many are still open or in progress."""
    rows = replication.tickets(spark, source_dir)
    return rows.groupBy(F.to_date("created_at").alias("day"), "issue_type").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"),
        F.count_if(F.col("status").isin("open", "in_progress")).cast("long").alias("still_open"),
    )


def ticket_sla_breaches(spark: SparkSession, source_dir: str, target_minutes: float = 60.0) -> DataFrame:
    """Per day of creation and issue type: tickets, first support replies later than
    ``target_minutes``, tickets still without a support reply, and the worst first-reply delay."""
    docs = replication.first_documents(spark, source_dir, SUPPORT_TICKETS)
    rows = first_responses(docs).withColumn("day", F.to_date("created"))
    minutes = F.col("first_response_minutes")
    return rows.groupBy("day", "issue_type").agg(
        F.count(F.lit(1)).cast("long").alias("tickets"),
        F.count_if(minutes > target_minutes).cast("long").alias("late_replies"),
        F.count_if(F.col("first_response_at").isNull()).cast("long").alias("no_reply"),
        F.max(minutes).alias("worst_delay_minutes"),
    )


def ticket_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfinished tickets standing at the end of every day, by issue type.

    Open and in-progress tickets stand from their creation day on; resolved and closed ones until the
    day before their last update. Tickets without a creation time, with another status, or finished
    without an update time are left out. Every issue type has a row for every day from the first
    creation to the last date seen. Tickets are first reduced to changes per day and type, so the
    running total sorts days, not tickets.
    """
    unfinished = F.col("status").isin("open", "in_progress")
    finished = F.col("status").isin("resolved", "closed") & F.col("updated_at").isNotNull()
    tickets = (replication.tickets(spark, source_dir).where(F.col("created_at").isNotNull() & (unfinished | finished))
               .select("issue_type", F.to_date("created_at").alias("opened"), F.to_date("updated_at").alias("updated"),
                       unfinished.alias("unfinished")))
    span = tickets.agg(F.min("opened").alias("first"), F.greatest(F.max("opened"), F.max("updated")).alias("last")).first()
    one, minus_one = F.lit(1).cast("long"), F.lit(-1).cast("long")
    stands = F.col("unfinished") | (F.col("updated") > F.col("opened"))
    steps = F.array(F.struct(F.col("opened").alias("day"), one.alias("change")),
                    F.struct(F.when(~F.col("unfinished"), F.col("updated")).alias("day"), minus_one.alias("change")))
    changes = (tickets.where(stands).select("issue_type", F.explode(steps).alias("s"))
               .select("issue_type", "s.day", "s.change").where(F.col("day").isNotNull()))
    days = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    calendar = (tickets.select("issue_type").distinct()
                .select("issue_type", F.explode(days).alias("day"), F.lit(0).cast("long").alias("change")))
    by_day = changes.unionByName(calendar).groupBy("issue_type", "day").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("issue_type").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select("day", "issue_type", F.sum("change").over(running).alias("backlog"))


def support_ticket_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state a ticket went through, as numbered versions that point to the next one.

    A document starts a version when its user, status or issue type differs from the ticket's document before
    it. Documents are compared with their predecessor by a range-partitioned scan, so a ticket with
    very many documents is spread over several tasks; so are its versions when they are numbered.
    """
    state = ["user_id", "status", "issue_type"]
    docs = read_collection(spark, source_dir, SUPPORT_TICKETS.source).select("ticket_id", F.col("_id").alias("first_id"), *state)
    followed = sequence_within_groups(docs, "ticket_id", ["first_id"], state)
    same = F.lit(True)
    for column in state:
        same = same & F.col(column).eqNullSafe(F.col(f"prev_{column}"))
    versions = sequence_within_groups(followed.where((F.col("seq") == 1) | ~same).select(docs.columns), "ticket_id", ["first_id"], [])
    following = versions.select("ticket_id", (F.col("seq") - 1).alias("seq"), F.col("first_id").alias("next_id"))
    return (versions.join(following, ["ticket_id", "seq"], "left")
            .select("ticket_id", F.col("seq").cast("int").alias("version"), *state, "first_id", "next_id",
                    F.col("next_id").isNull().alias("is_current")))
