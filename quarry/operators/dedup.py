"""Keep one row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row, so "first" needs an order column (``_id`` for document
exports, whose text order is arrival order). ``row_number() == 1`` over a key window is planned by
Catalyst as a *partial* ``WindowGroupLimit`` before the shuffle and a final one after it: each map
task already keeps a single row per key, so a hot key that holds a third of the input still sends
only one row per task through the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rank"


def _cols(cols: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str | Column] | str | Column) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending, NULLs last). NULL keys form one group."""
    order = [c.asc_nulls_last() for c in _cols(order_by)]
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str | Column] | str | Column) -> DataFrame:
    """One row per key: the last by ``order_by`` (the largest; NULLs lose)."""
    order = [c.desc_nulls_last() for c in _cols(order_by)]
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)

