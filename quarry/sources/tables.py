"""Readers for the exported inputs.

Every input is a Parquet export (one file or a folder of files) named ``<name>.parquet`` inside a
source folder, read with its declared schema. Document collections may also be exported as JSON
Lines; ``read_collection`` accepts the format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import schemas

COLLECTION_SCHEMAS = {
    "iot_readings": schemas.IOT_READINGS,
    "temperature_readings": schemas.TEMPERATURE_READINGS,
    "user_sessions_src": schemas.USER_SESSIONS_SRC,
    "event_logs_src": schemas.EVENT_LOGS_SRC,
    "support_tickets_src": schemas.SUPPORT_TICKETS_SRC,
    "user_recommendations_src": schemas.USER_RECOMMENDATIONS_SRC,
    "moderation_queue_src": schemas.MODERATION_QUEUE_SRC,
    "event_sessions_src": schemas.EVENT_SESSIONS_SRC,
    "moderation_decisions_src": schemas.MODERATION_DECISIONS_SRC,
    "nutrition_xml": schemas.NUTRITION_XML,
    "pets_json": schemas.PETS_JSON,
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = "json" if fmt == "json" else fmt
    return f"{source_dir.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read ``<source_dir>/<name>.<fmt>`` with its declared schema (or the one given)."""
    ddl = schema or COLLECTION_SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if ddl:
        reader = reader.schema(ddl)
    return reader.load(table_path(source_dir, name, fmt))


def read_collection(spark: SparkSession, source_dir: str, collection: str, fmt: str = "parquet") -> DataFrame:
    """A whole document collection export: no filter, no projection, declared schema."""
    return read_table(spark, source_dir, collection, fmt=fmt)


def read_iot_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "iot_readings")
