"""Column expressions used across the feeds.  None of them needs a Python UDF."""

from shiftboard.functions.dates import day_of_month_date, text_date, to_day
from shiftboard.functions.numbers import duration_seconds, integer_text, row_total, any_active
from shiftboard.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    first_token,
    is_present,
    norm_key,
    repair_mojibake,
    strip_text,
)

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "any_active", "day_of_month_date", "duration_seconds", "first_token",
    "integer_text", "is_present", "norm_key", "repair_mojibake", "row_total", "strip_text", "text_date", "to_day",
]
