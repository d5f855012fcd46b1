"""Flatten the nutrition XML files and the pet JSON files into CSV.

Each job parses the documents with a declared schema, saves the flat rows as Parquet, writes the
CSV from that saved copy (so the documents are parsed once), and returns the flat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import source_tag, workspace_path
from quarry.sinks.files import write_csv, write_parquet
from quarry.sources import read_table
from quarry.sources.documents import daily_value_shares, flatten_foods, flatten_pet_records

# The flat files end their lines with CRLF, like the files users already consume.
FLAT_FILE_LINE_END = "\r\n"


def _output(spark: SparkSession, job: str, source_dir: str, output_dir: str | None) -> str:
    return output_dir or workspace_path(spark, "flatten", job, source_tag(source_dir))


def _write_flat(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    write_parquet(rows, f"{out}/rows")
    saved = spark.read.parquet(f"{out}/rows")
    write_csv(saved, f"{out}/csv", line_sep=FLAT_FILE_LINE_END)
    return saved


def flatten_nutrition(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every direct ``food`` element of the nutrition documents as 17 text columns, written as CSV."""
    out = _output(spark, "nutrition", source_dir, output_dir)
    return _write_flat(spark, flatten_foods(read_table(spark, source_dir, "nutrition_xml")), out)


def flatten_pets(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every element of the pet documents' ``pets`` arrays as five text columns, written as CSV."""
    out = _output(spark, "pets", source_dir, output_dir)
    return _write_flat(spark, flatten_pet_records(read_table(spark, source_dir, "pets_json")), out)


def food_daily_value_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the recommended daily amount of each nutrient every food covers."""
    return daily_value_shares(read_table(spark, source_dir, "nutrition_xml"))
