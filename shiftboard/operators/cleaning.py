"""Column selection, filters and fills shared by the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.functions import any_active, row_total, strip_text


def conform_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to standard names and keep only those (``{source: standard}``)."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"missing columns {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def clean_headers(names: list[str]) -> list[str]:
    """Header labels with non-breaking spaces turned into spaces and outer white space removed."""
    return [name.replace("\u00a0", " ").strip() for name in names]


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose label equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix``; null never does.  Unlike LIKE, '_' is not a wildcard."""
    return df.where(F.col(column).startswith(prefix))


def drop_inactive_rows(df: DataFrame, columns: list[str], also_empty=None) -> DataFrame:
    """Drop rows whose listed columns are all null or 0 (and, if given, where ``also_empty`` holds)."""
    inactive = ~any_active(*columns)
    if also_empty is not None:
        inactive = inactive & also_empty
    return df.where(~inactive)


def fill_when_active(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null becomes 0 in ``columns`` only on rows whose total over them (null as 0) is above 0."""
    total = row_total(*columns)
    return df.withColumns({c: F.when(total > 0, F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)))
                           .otherwise(F.col(c)) for c in columns})


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing metrics become 0 (after an outer combination within one feed)."""
    return df.fillna(0, subset=list(columns))


def cast_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts as nullable 64-bit integers."""
    return df.withColumns({c: F.col(c).cast("bigint") for c in columns})


def keys_first(df: DataFrame, keys: list[str], drop: list[str] = ()) -> DataFrame:
    """Drop helper columns and put the key columns first."""
    rest = [c for c in df.columns if c not in keys and c not in drop]
    return df.select(*keys, *rest)


def strip_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Labels with outer Unicode white space removed; case is kept."""
    return df.withColumns({c: strip_text(c) for c in columns})
