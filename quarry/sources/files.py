"""File and table readers with declared schemas: XML and JSON document files, CSV, catalog and
JDBC tables.

Document files are parsed by Spark's own readers: XML with a ``rowTag`` (one row per matching
element), JSON with ``multiLine`` (one row per file) and its array field unnested with ``inline``.
A multi-line document is read by one task, so large inputs should arrive as many files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_collection


def scan_xml_records(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    """One row per ``row_tag`` element of the XML files at ``path``.

    Attributes read as ``_name`` and element text beside attributes as ``_VALUE``. Note that
    ``rowTag`` matches the tag at any depth; documents stored as text are better parsed with
    ``quarry.sources.documents``, which reads only the root's direct children.
    """
    return spark.read.option("rowTag", row_tag).schema(schema).xml(path)


def scan_json_array(spark: SparkSession, path: str, field: str, element_schema: str) -> DataFrame:
    """One row per element of the top-level array ``field`` of each JSON file; none if it is absent."""
    docs = spark.read.option("multiLine", True).schema(f"`{field}` ARRAY<STRUCT<{element_schema}>>").json(path)
    return docs.select(F.inline(F.col(field)))


def scan_csv(spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, breaks_in_fields: bool = True) -> DataFrame:
    """Read a headed CSV as text and pick and cast columns *by header name*.

    Spark applies a declared CSV schema by position; reading as text first means a reordered or
    extended file still maps its columns correctly. ``columns`` maps header names to Spark types;
    header names may contain characters such as ``/``.

    Quoted fields may hold line breaks, so each file is read by one task. Where none does, pass
    ``breaks_in_fields=False``: large files are then split over many tasks.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", breaks_in_fields)
           .option("inferSchema", False).csv(path))
    if not columns:
        return raw
    return raw.select(*[F.col(f"`{name}`").try_cast(dtype).alias(name) for name, dtype in columns.items()])


def scan_documents(spark: SparkSession, source: str, collection: str, fmt: str = "parquet") -> DataFrame:
    """A whole document-collection export (Parquet or JSON Lines) with its declared schema."""
    return read_collection(spark, source, collection, fmt=fmt)


def scan_table(spark: SparkSession, table: str, jdbc: Mapping[str, str] | None = None) -> DataFrame:
    """A catalog table, or a JDBC table when connection options are given.

    For JDBC pass ``url``, ``dbtable`` and, for a parallel read, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """
    if jdbc:
        return spark.read.format("jdbc").options(**jdbc).load()
    return spark.table(table)
