"""Exact and approximate quantiles.

Exact quantiles use Spark's ``percentile`` aggregate: linear interpolation at position
``q * (n - 1)``, NULLs ignored. It is a partial aggregate over a value -> count map, so the shuffle
and the final merge carry one entry per *distinct value*, not per row. Integer temperatures have a
few hundred distinct values at any data size, which makes the exact path cheap at scale.

The bounds are collected as plain scalars and applied as literals, so the trim becomes a
``temp BETWEEN lo AND hi`` predicate that Parquet can push down, instead of a join with a
one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequence import sequence_within_groups
from quarry.operators.skew import join_per_key


@dataclass(frozen=True)
class QuantileBounds:
    lower: float | None
    upper: float | None
    values: int


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row: ``q_<i>`` columns with the exact quantiles and ``n`` non-NULL values."""
    value = F.col(col)
    if df.schema[col].dataType.typeName() in ("double", "float"):
        value = F.when(~F.isnan(value), value)  # Spark orders NaN above every number
    agg = F.percentile(value, F.array(*[F.lit(float(p)) for p in probs]))
    out = df.agg(agg.alias("q"), F.count(value).alias("n"))
    return out.select(*[F.col("q")[i].alias(f"q_{i}") for i in range(len(probs))], "n")


def exact_quantiles_bracketed(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000,
                              gathered: int = 100_000) -> list[float | None]:
    """Exact linearly interpolated quantiles for columns with very many distinct values.

    ``percentile`` merges a value -> count map in one task, which suits small value domains. Here each
    target rank has an open interval of values that holds it, at first all of them. While an interval holds
    more than ``gathered`` values, approximate quantiles a little below and above the rank cut it down to
    about ``6 / accuracy`` of its size, and counting confirms on which side of the cuts the rank lies. Only
    what is left is sorted, so no task holds more than ``gathered`` values for a rank, whatever the input.

    Returns one value per probability (None when there are no values). NULL and NaN are ignored.
    """
    v = F.col("v")
    values = df.select(F.col(col).cast("double").alias("v")).where(v.isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return [None for _ in probs]

    def inside(low: float | None, high: float | None) -> Column:
        return (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)

    found: dict[int, float] = {}
    # rank -> interval's ends, values before it, values in it
    spans = {int(side(q * (n - 1))): (None, None, 0, n) for q in probs for side in (math.floor, math.ceil)}
    while wide := {rank: span for rank, span in spans.items() if span[3] > gathered}:
        cuts = values.agg(*[
            F.percentile_approx(F.when(inside(low, high), v),
                                [min(1.0, max(0.0, (rank - before) / size + by / accuracy)) for by in (-2, 2)], accuracy)
            for rank, (low, high, before, size) in wide.items()]).first()
        counts = values.agg(*[
            F.array(F.count_if(inside(low, a)), F.count_if(v == a), F.count_if(inside(a, b)), F.count_if((v == b) & (v > a)))
            for (low, _, _, _), (a, b) in zip(wide.values(), cuts)]).first()
        for (rank, (low, high, before, size)), (a, b), (under, at_a, between, at_b) in zip(wide.items(), cuts, counts):
            del spans[rank]
            place = rank - before
            if place < under:
                spans[rank] = (low, a, before, under)
            elif place < under + at_a:
                found[rank] = a
            elif place < under + at_a + between:
                spans[rank] = (a, b, before + under + at_a, between)
            elif place < under + at_a + between + at_b:
                found[rank] = b
            else:
                passed = under + at_a + between + at_b
                spans[rank] = (b, high, before + passed, size - passed)
    if spans:
        left = values.agg(*[F.get(F.sort_array(F.collect_list(F.when(inside(low, high), v))), F.lit(rank - before))
                            for rank, (low, high, before, _) in spans.items()]).first()
        found |= dict(zip(spans, left))
    out = []
    for q in probs:
        place = q * (n - 1)
        low, high = found[math.floor(place)], found[math.ceil(place)]
        out.append(low if low == high else low + (high - low) * (place - math.floor(place)))
    return out


def group_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Per ``group``: ``n`` non-NULL values and their exact linearly interpolated quantiles ``q_<i>``.

    Values are ranked within their groups by a range-partitioned scan, and only those at the two ranks around each
    quantile are gathered, so a group of any size is never held in one task. Groups without values have no row.
    """
    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    values = present.select(group, value, F.xxhash64(*df.columns).alias("__mix"))
    ranked = sequence_within_groups(values, group, [value, "__mix"], []).select(group, value, (F.col("seq") - 1).alias("__rank"))
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).withColumn("n", F.col("rows"))
    place = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    around = reduce(lambda a, b: a | b, [F.col("__rank").between(F.floor(p), F.ceil(p)) for p in place])
    picked = join_per_key(ranked, sizes, [group], ranked.count()).where(around)
    ends = [f(F.when(F.col("__rank") == edge(p), F.col(value))).alias(f"__{name}_{i}")
            for i, p in enumerate(place) for name, edge, f in (("low", F.floor, F.min), ("high", F.ceil, F.max))]
    return picked.groupBy(group, "n").agg(*ends).select(group, "n", *[
        (F.col(f"__low_{i}") + (F.col(f"__high_{i}") - F.col(f"__low_{i}")) * (p - F.floor(p))).alias(f"q_{i}") for i, p in enumerate(place)])


INTEGRAL_TYPES = ("byte", "short", "integer", "long", "date", "boolean")


def quantile_bounds(df: DataFrame, col: str, lower: float = 0.05, upper: float = 0.95) -> QuantileBounds:
    """The exact lower and upper quantile of ``col`` as scalars (NULL when there are no values).

    Integer-like columns use ``percentile`` (a value -> count map, bounded by the value domain);
    other columns use the bracketed method, whose memory does not grow with distinct values.
    """
    if df.schema[col].dataType.typeName() in INTEGRAL_TYPES:
        row = exact_quantiles(df, col, (lower, upper)).first()
        if row is None or row["n"] == 0:
            return QuantileBounds(None, None, 0)
        return QuantileBounds(float(row["q_0"]), float(row["q_1"]), int(row["n"]))
    lo, hi = exact_quantiles_bracketed(df, col, (lower, upper))
    n = df.where(F.col(col).isNotNull()).count() if lo is not None else 0
    return QuantileBounds(lo, hi, n)


def within_bounds(col: str | Column, bounds: QuantileBounds) -> Column:
    """Inclusive bound check; NULL values and an empty bound set fail it."""
    value = F.col(col) if isinstance(col, str) else col
    if bounds.lower is None or bounds.upper is None:
        return F.lit(False)
    return value.between(F.lit(bounds.lower), F.lit(bounds.upper)) & value.isNotNull()


def trim_by_percentile(df: DataFrame, col: str, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Remove rows outside the inclusive exact quantile bounds (no clipping; NULLs are removed)."""
    bounds = quantile_bounds(df, col, lower, upper)
    return df.where(within_bounds(col, bounds))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000,
                     group_by: Sequence[str] = ()) -> DataFrame:
    """Quantiles from Spark's Greenwald-Khanna sketch: each is a value present in the data whose
    rank is within ``n / accuracy`` of the exact rank, computed with bounded memory per group."""
    agg = F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy)
    grouped = df.where(F.col(col).isNotNull())
    out = (grouped.groupBy(*group_by) if group_by else grouped).agg(agg.alias("q"), F.count(col).alias("n"))
    return out.select(*group_by, *[F.col("q")[i].alias(f"q_{i}") for i in range(len(probs))], "n")
