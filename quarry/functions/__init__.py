"""Column -> Column helpers used across the jobs."""

from quarry.functions.arrays import array_count, array_to_text
from quarry.functions.numeric import (
    cents_to_decimal,
    div_round_half_even,
    div_round_half_up,
    mean_half_even,
    round_half_even,
    round_half_up,
    round_half_up_decimal,
    to_cents,
)
from quarry.functions.text import collapse_space, normalize_text, strip_space, text_or_empty
from quarry.functions.time import (
    day_of,
    days_before,
    derive_date,
    elapsed,
    hour_start,
    micros_between,
    minutes_between,
    parse_day_first,
    parse_iso_timestamp,
    parse_iso_utc,
    parse_timestamp,
    rounded_hours_between,
    rounded_minutes_between,
)

__all__ = [
    "array_count",
    "array_to_text",
    "cents_to_decimal",
    "collapse_space",
    "day_of",
    "days_before",
    "derive_date",
    "elapsed",
    "div_round_half_even",
    "div_round_half_up",
    "hour_start",
    "mean_half_even",
    "micros_between",
    "minutes_between",
    "normalize_text",
    "parse_day_first",
    "parse_iso_timestamp",
    "parse_iso_utc",
    "parse_timestamp",
    "round_half_even",
    "round_half_up",
    "round_half_up_decimal",
    "rounded_hours_between",
    "rounded_minutes_between",
    "strip_space",
    "text_or_empty",
    "to_cents",
]
