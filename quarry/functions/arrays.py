"""Array helpers for document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_count(c: Column | str) -> Column:
    """Number of elements; NULL for a NULL array (``size`` would give -1 without ANSI mode)."""
    arr = _col(c)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def array_to_text(c: Column | str, sep: str = ", ") -> Column:
    """Join elements in order without escaping; a NULL or empty array gives ``""``.

    NULL elements are skipped, as ``array_join`` does.
    """
    return F.coalesce(F.array_join(_col(c), sep), F.lit(""))
