"""Joins that stay balanced when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, values: DataFrame, keys: list[str], total: int, count_col: str = "rows",
                 share: int = 1000) -> DataFrame:
    """``rows`` joined with ``values``, which has one row per key and in ``count_col`` the number of rows with that key.

    Fewer than ``share`` keys can hold more than 1 / ``share`` of all ``total`` rows. Only their values are
    broadcast, so those rows stay where they are; the others are shuffled by key. ``count_col`` is not returned.
    """
    often = F.col(count_col) * share > total
    found = [c for c in values.columns if c not in (*keys, count_col)]
    hot = values.where(often).select(*keys, F.struct(*found).alias("__hot"))
    marked = rows.join(F.broadcast(hot), keys, "left")
    return (marked.where("__hot is not null").select(*rows.columns, *[f"__hot.{c}" for c in found])
            .unionByName(marked.where("__hot is null").drop("__hot").join(values.where(~often).drop(count_col), keys)
                         .select(*rows.columns, *found)))
