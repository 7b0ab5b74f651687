"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

from shiftboard.sources.tables import RAW_TABLES


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / sf)


def duckdb_rows(sql: str, folder: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, order_by: list[str] | None = None):
    """Same multiset of rows; with ``order_by``, also the same sequence of those columns."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if order_by:
        idx = [cols.index(c) for c in order_by]
        seq = lambda rows: [tuple(_norm(r[i]) for i in idx) for r in rows]
        assert seq(got) == seq(expected), "row order differs"
    a, b = multiset(got), multiset(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}")
