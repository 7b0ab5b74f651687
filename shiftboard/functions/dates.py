"""Dates: timestamps floored to days, typed date text, and day-number headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours sheets type dates as 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'; anything else
# ('0', 'férié', a blank) is not a date.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def to_day(c: Column | str) -> Column:
    """Calendar day of a timestamp or date column (zone-less, so no shift)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("date")


def text_date(c: Column | str) -> Column:
    """Day of a typed date text of the form yyyy-MM-dd[ HH:mm:ss]; null otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
    )
    return F.when(c.rlike(_ISO_DAY), parsed.cast("date"))


def day_of_month_date(day_text: Column, month_start: Column) -> Column:
    """The date of day number ``day_text`` (ASCII digits) in the month of ``month_start``.

    Non-numeric headers ('Total') and days the month does not have (0, 32,
    30 February) give null.
    """
    day = F.when(day_text.rlike(r"^[0-9]+\z"), day_text.try_cast("int"))
    text = F.concat_ws("-", F.year(month_start).cast("string"), F.month(month_start).cast("string"),
                       day.cast("string"))
    return F.when(day.isNotNull(), F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date"))
