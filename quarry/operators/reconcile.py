"""Comparing two tables as bags of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_keys(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between the two: ``<key>, status, source_rows, target_rows``.

    A key agrees when both sides hold the same rows for it, each equally often; NULL equals NULL. ``status`` is
    ``missing`` without target rows, ``unexpected`` without source rows, else ``changed``. Equal rows are
    counted before the shuffle, so repeated rows and frequent keys cost little.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = (source.select(*columns, one.alias("source_rows"), none.alias("target_rows"))
            .unionByName(target.select(*columns, none.alias("source_rows"), one.alias("target_rows"))))
    versions = both.groupBy(*columns).agg(F.sum("source_rows").alias("source_rows"), F.sum("target_rows").alias("target_rows"))
    keys = versions.groupBy(key).agg(
        F.bool_or(F.col("source_rows") != F.col("target_rows")).alias("differs"),
        F.sum("source_rows").alias("source_rows"), F.sum("target_rows").alias("target_rows"))
    status = F.when(F.col("target_rows") == 0, "missing").when(F.col("source_rows") == 0, "unexpected").otherwise("changed")
    return keys.where("differs").select(key, status.alias("status"), "source_rows", "target_rows")
