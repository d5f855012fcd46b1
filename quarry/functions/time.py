"""Time parsing and differences that do not depend on the session time zone.

* Sensor times are day-first local text (``25-08-2025 18:16``, also unpadded ``8-6-2025 9:05``).
  They are split with a regex and built with ``try_make_timestamp_ntz``, so impossible dates such
  as ``31-02-2025`` give NULL instead of failing the job.
* Collection times are ISO-8601 text meaning UTC, with or without ``Z`` and fractions. Casting
  straight to ``TIMESTAMP_NTZ`` keeps the written wall-clock time, which is the UTC time.
* Differences are taken in whole microseconds, so later rounding can be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import div_round_half_even

# day-month-year hour:minute with one- or two-digit fields and a four-digit year
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d-M-yyyy H:m`` text to TIMESTAMP_NTZ; NULL when the text or the date is invalid.

    One regex check of the layout and one split into its five numbers; impossible dates such as
    ``31-02-2025`` are rejected by ``try_make_timestamp_ntz``. The split is bound once through a
    higher-order function, so it is not re-evaluated for each of the five fields.
    """
    text = _col(c)
    numbers = F.transform(F.split(text, "[- :]"), lambda x: x.try_cast("int"))
    built = F.transform(F.array(numbers),
                        lambda n: F.try_make_timestamp_ntz(n[2], n[1], n[0], n[3], n[4], F.lit(0)))
    return F.when(text.rlike(DAY_FIRST_PATTERN), built[0])


def parse_timestamp(c: Column | str, pattern: str = "d-M-yyyy H:m") -> Column:
    """Parse text with a datetime pattern to TIMESTAMP_NTZ; NULL when it does not parse.

    The day-first sensor layout uses the zone-independent ``parse_day_first``; other patterns go
    through ``try_to_timestamp``, which reads zone-less text in the session time zone (UTC for the
    jobs here), and keep the written wall-clock time.
    """
    if pattern == "d-M-yyyy H:m":
        return parse_day_first(c)
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("timestamp_ntz")


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO-8601 text that means UTC (``...Z``, ``....123Z`` or no zone) to TIMESTAMP_NTZ."""
    return _col(c).try_cast("timestamp_ntz")


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text meaning UTC to TIMESTAMP_NTZ (same as ``parse_iso_utc``)."""
    return parse_iso_utc(c)


def day_of(c: Column | str) -> Column:
    """The calendar day of a TIMESTAMP_NTZ."""
    return F.to_date(_col(c))


def derive_date(c: Column | str, as_text: bool = False) -> Column:
    """The calendar day, as a DATE or as ``yyyy-MM-dd`` text."""
    day = F.to_date(_col(c))
    return F.date_format(day, "yyyy-MM-dd") if as_text else day


def days_before(c: Column | str, days: int) -> Column:
    """A date ``days`` whole days earlier."""
    return F.date_sub(_col(c), days)


def elapsed(start: Column | str, end: Column | str, unit: str = "minute", scale: int = 2) -> Column:
    """Time from ``start`` to ``end`` in minutes or hours, rounded half to even; may be negative."""
    if unit.startswith("minute"):
        return rounded_minutes_between(start, end, scale)
    if unit.startswith("hour"):
        return rounded_hours_between(start, end, scale)
    raise ValueError(f"unknown unit {unit!r}")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds (negative when end is earlier); NULL if either is."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact fractional minutes between two timestamps."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def rounded_minutes_between(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Minutes rounded half to even at ``scale`` decimals, computed on the exact microsecond count."""
    factor = 10 ** scale
    cents = div_round_half_even(micros_between(start, end), MICROS_PER_MINUTE // factor)
    return cents / F.lit(float(factor))


def rounded_hours_between(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Hours rounded half to even at ``scale`` decimals, computed on the exact microsecond count."""
    factor = 10 ** scale
    cents = div_round_half_even(micros_between(start, end), MICROS_PER_HOUR // factor)
    return cents / F.lit(float(factor))


def hour_start(c: Column | str) -> Column:
    """Truncate a timestamp to its hour."""
    return F.date_trunc("hour", _col(c))
