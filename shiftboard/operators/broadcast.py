"""Broadcast joins guarded by a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every executor; a larger one
# is joined by shuffle instead.  Rosters hold one row per agent, far below it.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; beyond the bound Spark plans a shuffle join.
    ``small`` passes a decision already taken for a table ``df`` is derived
    from without adding rows (a projection, filter or distinct of it).
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df
