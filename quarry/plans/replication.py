"""Replicate the five document collections into five keyed tables.

For every collection: read the export with its declared schema, keep the first document per key
(the smallest ``_id``, i.e. the earliest arrival; later re-sends and verbatim copies are ignored),
derive the flat columns, drop ``_id``, and full-refresh the target table after checking the key.

The ``*_rows`` functions are the pure transforms, reused by the analytics jobs; the
``replicate_*`` functions are the loads, which return the table as it stands afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    array_count,
    array_to_text,
    parse_iso_utc,
    rounded_hours_between,
    rounded_minutes_between,
)
from quarry.operators.dedup import keep_first
from quarry.sinks.tables import LoadResult, full_refresh
from quarry.sources import read_collection
from quarry.sources import schemas


@dataclass(frozen=True)
class Collection:
    source: str
    table: str
    key: str
    ddl: str


USER_SESSIONS = Collection("user_sessions_src", "user_sessions", "session_id", schemas.USER_SESSIONS)
EVENT_LOGS = Collection("event_logs_src", "event_logs", "event_id", schemas.EVENT_LOGS)
SUPPORT_TICKETS = Collection("support_tickets_src", "support_tickets", "ticket_id", schemas.SUPPORT_TICKETS)
USER_RECOMMENDATIONS = Collection("user_recommendations_src", "user_recommendations", "user_id",
                                  schemas.USER_RECOMMENDATIONS)
MODERATION_QUEUE = Collection("moderation_queue_src", "moderation_queue", "review_id", schemas.MODERATION_QUEUE)

COLLECTIONS = (USER_SESSIONS, EVENT_LOGS, SUPPORT_TICKETS, USER_RECOMMENDATIONS, MODERATION_QUEUE)


def first_documents(spark: SparkSession, source_dir: str, collection: Collection) -> DataFrame:
    """The first document per key (smallest ``_id``) of a collection export."""
    return keep_first(read_collection(spark, source_dir, collection.source), collection.key, "_id")


# --- transforms -------------------------------------------------------------------------------
# Each collection's flat columns are exposed as a list of expressions over the source document,
# so other jobs (merges, streams) can select them next to extra columns such as ``_id``.


def user_sessions_columns() -> list[Column]:
    start, end = parse_iso_utc("start_time"), parse_iso_utc("end_time")
    return [
        F.col("session_id"),
        F.col("user_id"),
        start.alias("start_time"),
        end.alias("end_time"),
        rounded_minutes_between(start, end).alias("session_duration_minutes"),
        array_count("pages_visited").alias("pages_visited_count"),
        array_to_text("pages_visited").alias("pages_visited_list"),
        F.col("device"),
        array_to_text("actions").alias("actions_list"),
    ]


def event_logs_columns() -> list[Column]:
    """``details`` spread into six nullable columns; ``code`` becomes ``error_code``."""
    return [
        F.col("event_id"),
        parse_iso_utc("timestamp").alias("timestamp"),
        F.col("event_type"),
        F.col("details.page").alias("page"),
        F.col("details.element").alias("element"),
        F.col("details.product_id").alias("product_id"),
        F.col("details.amount").cast("double").alias("amount"),
        F.col("details.query").alias("query"),
        F.col("details.code").cast("int").alias("error_code"),
    ]


def support_tickets_columns() -> list[Column]:
    created, updated = parse_iso_utc("created_at"), parse_iso_utc("updated_at")
    return [
        F.col("ticket_id"),
        F.col("user_id"),
        F.col("status"),
        F.col("issue_type"),
        array_count("messages").alias("message_count"),
        created.alias("created_at"),
        updated.alias("updated_at"),
        rounded_hours_between(created, updated).alias("resolution_time_hours"),
    ]


def user_recommendations_columns() -> list[Column]:
    return [
        F.col("user_id"),
        array_count("recommended_products").alias("recommended_count"),
        array_to_text("recommended_products").alias("recommended_products_list"),
        parse_iso_utc("last_updated").alias("last_updated"),
    ]


def moderation_queue_columns() -> list[Column]:
    return [
        F.col("review_id"),
        F.col("user_id"),
        F.col("product_id"),
        F.col("review_text"),
        F.col("rating"),
        F.col("moderation_status"),
        array_to_text("flags").alias("flags_list"),
        parse_iso_utc("submitted_at").alias("submitted_at"),
    ]


def user_sessions_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*user_sessions_columns())


def event_logs_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*event_logs_columns())


def support_tickets_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*support_tickets_columns())


def user_recommendations_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*user_recommendations_columns())


def moderation_queue_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*moderation_queue_columns())


TRANSFORMS = {
    USER_SESSIONS.table: user_sessions_rows,
    EVENT_LOGS.table: event_logs_rows,
    SUPPORT_TICKETS.table: support_tickets_rows,
    USER_RECOMMENDATIONS.table: user_recommendations_rows,
    MODERATION_QUEUE.table: moderation_queue_rows,
}


def replicated_rows(spark: SparkSession, source_dir: str, collection: Collection) -> DataFrame:
    """The rows a replication would load, without loading them."""
    return TRANSFORMS[collection.table](first_documents(spark, source_dir, collection))


def sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicated_rows(spark, source_dir, USER_SESSIONS)


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicated_rows(spark, source_dir, EVENT_LOGS)


def tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicated_rows(spark, source_dir, SUPPORT_TICKETS)


def recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicated_rows(spark, source_dir, USER_RECOMMENDATIONS)


def reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return replicated_rows(spark, source_dir, MODERATION_QUEUE)


# --- loads ------------------------------------------------------------------------------------


def load_collection(spark: SparkSession, source_dir: str, collection: Collection,
                    table: str | None = None) -> LoadResult:
    """Replace the target table's rows with the replicated collection; refuses an empty source
    and a NULL or repeated key before touching the table."""
    rows = replicated_rows(spark, source_dir, collection)
    return full_refresh(spark, rows, table or collection.table, collection.ddl, keys=[collection.key])


def _replicate(spark: SparkSession, source_dir: str, collection: Collection) -> DataFrame:
    result = load_collection(spark, source_dir, collection)
    return spark.table(result.table)


def replicate_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """UserSessions -> ``user_sessions``: duration in minutes, page count, page and action lists."""
    return _replicate(spark, source_dir, USER_SESSIONS)


def replicate_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """EventLogs -> ``event_logs``: ``details`` spread into six nullable columns."""
    return _replicate(spark, source_dir, EVENT_LOGS)


def replicate_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """SupportTickets -> ``support_tickets``: message count and hours from creation to last update."""
    return _replicate(spark, source_dir, SUPPORT_TICKETS)


def replicate_user_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """UserRecommendations -> ``user_recommendations``: product count and product list."""
    return _replicate(spark, source_dir, USER_RECOMMENDATIONS)


def replicate_moderation_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """ModerationQueue -> ``moderation_queue``: flags as list text."""
    return _replicate(spark, source_dir, MODERATION_QUEUE)


def replicate_all(spark: SparkSession, source_dir: str) -> tuple[dict[str, int], dict[str, Exception]]:
    """Load the five tables independently and concurrently (one thread submitting Spark jobs per
    collection): a failing load leaves the others done."""
    loaded, failed = {}, {}
    with ThreadPoolExecutor(max_workers=len(COLLECTIONS)) as pool:
        futures = {c.table: pool.submit(load_collection, spark, source_dir, c) for c in COLLECTIONS}
        for table, future in futures.items():
            try:
                loaded[table] = future.result().rows
            except Exception as exc:  # one collection's failure must not stop the others
                failed[table] = exc
    return loaded, failed


def replicate_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate all five collections and report ``table_name, row_count`` per loaded table.

    Raises after all five were attempted if any failed.
    """
    loaded, failed = replicate_all(spark, source_dir)
    if failed:
        raise RuntimeError(f"replication failed for {sorted(failed)}: {failed}")
    counts = [(name, spark.table(name).count()) for name in loaded]
    return spark.createDataFrame(counts, "table_name string, row_count long")
