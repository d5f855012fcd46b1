"""General DataFrame building blocks used by the jobs and available to users.

Projections, filters, aggregates and sorts expressed with built-in Spark expressions only, so they
stay inside whole-stage code generation and Catalyst can push filters and prune columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import normalize_text
from quarry.operators.dedup import keep_first
from quarry.operators.ranking import top_k as _top_k_ordered


def flatten_paths(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select nested fields by path as flat named columns: ``{"serving_units": "serving._units"}``.

    Path parts with characters such as ``-`` are quoted automatically.
    """
    def path_col(path: str) -> Column:
        return F.col(".".join(f"`{p}`" for p in path.split(".")))

    return df.select(*[path_col(path).alias(name) for name, path in mapping.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def expand_struct(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Lift a struct's fields to top-level columns (absent keys are NULL) and drop the struct."""
    fields = df.schema[col].dataType.fieldNames()
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(col).getField(f).alias(prefix + f) for f in fields])


def conform_columns(df: DataFrame, ddl: str) -> DataFrame:
    """Add missing columns as NULL, drop extras, cast and order as the DDL says."""
    from quarry.sinks.tables import conform

    return conform(df, ddl)


def filter_normalized_equals(df: DataFrame, col: str, value: str = "in") -> DataFrame:
    """Keep rows whose text, stripped of Unicode white space and lower-cased, equals ``value``.

    NULLs drop out; the stored text is not changed.
    """
    return df.where(normalize_text(col) == value)


def column_range(df: DataFrame, col: str) -> tuple:
    """The global minimum and maximum of a column, as scalars."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def filter_trailing_days(df: DataFrame, date_col: str = "date", days: int = 3) -> DataFrame:
    """Keep rows dated on or after ``max(date) - days``. The cutoff is computed once and applied as
    a literal, so a partitioned source prunes partitions."""
    _, last = column_range(df.select(date_col), date_col)
    if last is None:
        return df.limit(0)
    return df.where(F.col(date_col) >= F.lit(last - dt.timedelta(days=days)))


def dedup_keep_first(df: DataFrame, keys: Sequence[str] | str, order_by) -> DataFrame:
    """The first whole row per key by an explicit order (see ``quarry.operators.dedup``)."""
    return keep_first(df, keys, order_by)


def daily_mean(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Mean per day rounded half to even at 2 decimals; rows without a day are left out.

    Integer values are averaged exactly (integer sum over count); other types through doubles.
    """
    from quarry.functions import mean_half_even, round_half_even

    rows = df.where(F.col(date_col).isNotNull())
    if df.schema[value_col].dataType.typeName() in ("integer", "long", "short", "byte"):
        agg = rows.groupBy(date_col).agg(F.sum(value_col).alias("total"), F.count(value_col).alias("n"))
        return agg.select(date_col, mean_half_even("total", "n").alias(f"avg_{value_col}"))
    return rows.groupBy(date_col).agg(round_half_even(F.avg(value_col)).alias(f"avg_{value_col}"))


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """``stage, row_count`` for named DataFrames, computed as one job over their union."""
    parts = [df.select(F.lit(name).alias("stage")) for name, df in stages.items()]
    union = reduce(DataFrame.unionByName, parts)
    counts = union.groupBy("stage").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    names = list(stages)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("stage"))
    return counts.orderBy(order)


def grouped_summary(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows, and sum, mean, minimum and maximum of each measure, per group (a NULL key is a group)."""
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    for m in measures:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.avg(m).alias(f"avg_{m}"), F.min(m).alias(f"min_{m}"),
                 F.max(m).alias(f"max_{m}")]
    return df.groupBy(*keys).agg(*aggs)


def grouped_mode(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """The most frequent non-NULL value per group; a tie goes to the value that sorts first."""
    return df.groupBy(*keys).agg(F.mode(col, deterministic=True).alias(f"mode_{col}"))


def conditional_count(df: DataFrame, keys: Sequence[str], predicate: Column, name: str = "matching") -> DataFrame:
    """Rows per group that satisfy ``predicate``."""
    return df.groupBy(*keys).agg(F.count_if(predicate).cast("long").alias(name))


def top_k(df: DataFrame, by: str, tie_break: str, k: int = 5) -> DataFrame:
    """The k rows with the largest ``by``; a tie goes to the smaller ``tie_break``. Ranked 1..k."""
    return _top_k_ordered(df, [F.col(by).desc_nulls_last(), F.col(tie_break).asc_nulls_last()], k)


def bottom_k(df: DataFrame, by: str, tie_break: str, k: int = 5) -> DataFrame:
    """The k rows with the smallest ``by``; a tie goes to the smaller ``tie_break``. Ranked 1..k."""
    return _top_k_ordered(df, [F.col(by).asc_nulls_last(), F.col(tie_break).asc_nulls_last()], k)


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort with relational NULL placement: last when ascending, first when descending."""
    order = [F.col(k).desc_nulls_first() if descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, unioned in the given order."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
