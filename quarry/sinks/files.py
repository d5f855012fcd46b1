"""File sinks: stage outputs as Parquet and reports as CSV.

Spark's CSV defaults differ from the plain dialect users expect: it writes ``""`` for an empty
string, escapes quotes with a backslash and trims values. The options below give minimal quoting
(only values holding the separator, a quote or a line break), doubled inner quotes, empty strings
written as nothing, and untouched surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, line_sep: str = "\n", single_file: bool = False) -> None:
    """Replace the CSV output at ``path``.

    Spark writes a folder of part files, one per partition. ``single_file`` coalesces to one part
    and is meant for small reports only (a handful of rows), never for table-sized outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", line_sep).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
