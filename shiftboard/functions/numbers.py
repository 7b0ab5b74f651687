"""Numeric helpers: row totals, activity tests, integer and duration text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# [D day(s) ]H:MM:SS[.f] as written in call statistics sheets (hours may exceed 24).
_DURATION = r"^(?:([0-9]+) days? )?([0-9]+):([0-5][0-9]):([0-5][0-9](?:\.[0-9]+)?)\z"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_total(*cols) -> Column:
    """Sum across a row, null counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in _cols(cols)])


def any_active(*cols) -> Column:
    """True when at least one of the columns is neither null nor 0."""
    return reduce(lambda a, b: a | b, [F.coalesce(c != 0, F.lit(False)) for c in _cols(cols)])


def integer_text(c: Column | str) -> Column:
    """Integer text ('35', '-2') to bigint; any other text to null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def duration_seconds(c: Column | str, strict: bool = False) -> Column:
    """Duration text such as '00:03:25', '25:00:00', '0:03:25.5' or '1 days 02:00:00' in seconds.

    Text of any other shape gives null, or an error with ``strict=True``.
    """
    c = F.col(c) if isinstance(c, str) else c
    part = lambda i: F.regexp_extract(c, _DURATION, i)
    days = F.when(part(1) == "", F.lit(0)).otherwise(part(1).try_cast("bigint"))
    seconds = (days * 86400 + part(2).try_cast("bigint") * 3600 + part(3).try_cast("bigint") * 60).cast(
        "decimal(38,6)") + part(4).try_cast("decimal(38,6)")
    ok = c.rlike(_DURATION)
    value = F.when(ok, seconds.cast("double"))
    if strict:
        value = F.when(c.isNull(), F.lit(None).cast("double")).when(
            ~ok, F.raise_error(F.concat(F.lit("not a duration: "), c))).otherwise(seconds.cast("double"))
    return value
