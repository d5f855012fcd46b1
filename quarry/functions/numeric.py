"""Exact rounding.

Two rounding rules are in use. Cleaned means and durations round *half to even*; the marts round
*half away from zero* into ``DECIMAL(18,2)``. Rounding a double is inexact near a tie
(``30.015`` is stored as ``30.01499...``), so wherever the exact value is a ratio of integers
(a sum of integer temperatures over a count, a microsecond difference over a unit) we round the
ratio with integer arithmetic and only then convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def _exact_quotient(multiple: Column, d: Column) -> Column:
    """``multiple / d`` where ``d`` divides ``multiple`` exactly, without a trip through double."""
    return (multiple.cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")


def div_round_half_even(numerator: Column | str, denominator: Column | str | int) -> Column:
    """``round(n / d)`` for integers with ties to even; ``d`` must be positive."""
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    r = F.pmod(n, d)
    q = _exact_quotient(n - r, d)
    twice = r * 2
    bump = F.when(twice > d, 1).when(twice < d, 0).otherwise(F.pmod(q, F.lit(2)))
    return (q + bump).cast("long")


def div_round_half_up(numerator: Column | str, denominator: Column | str | int) -> Column:
    """``round(n / d)`` for integers with ties away from zero; ``d`` must be positive."""
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a = F.abs(n)
    r = F.pmod(a, d)
    q = _exact_quotient(a - r, d)
    mag = q + F.when(r * 2 >= d, 1).otherwise(0)
    return F.when(n < 0, -mag).otherwise(mag).cast("long")


def mean_half_even(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean of integers (``total / count``) rounded half to even at ``scale`` decimals, as double."""
    factor = 10 ** scale
    return F.when(_col(count) > 0, div_round_half_even(_col(total) * factor, count) / F.lit(float(factor)))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Half-to-even rounding of a double the way NumPy does it: ``rint(x * 10^s) / 10^s``."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * factor) / factor


def to_cents(c: Column | str, scale: int = 2) -> Column:
    """A double already rounded to ``scale`` decimals, as an exact integer count of units."""
    return F.rint(_col(c) * float(10 ** scale)).cast("long")


def cents_to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Integer units (cents) to ``DECIMAL(precision, scale)`` without float noise."""
    return (_col(c).cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def round_half_up_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Cast to numeric and round half away from zero, absorbing float noise (1.0049999999999997 -> 1.01)."""
    return F.round(_col(c).cast("decimal(38,10)"), scale).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Cast to numeric and round half away from zero (``DECIMAL(precision, scale)``)."""
    return round_half_up_decimal(c, precision, scale)
