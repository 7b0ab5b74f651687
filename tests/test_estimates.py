"""Sketch-based profiles stay within their stated error of the exact values."""

import pytest
from pyspark.sql import functions as F

from shiftboard.plans import profiling


@pytest.fixture(scope="module")
def folder(sf_small):
    return sf_small


def test_approx_distinct_within_five_percent(spark, folder):
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in profiling.approx_column_profile_job(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): r.n_distinct
             for r in profiling.column_profile_job(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_quantiles_rank_error(spark, folder):
    from shiftboard.sources.tables import read_table
    for r in profiling.approx_quantiles_job(spark, folder).collect():
        col = read_table(spark, folder, r.table_name).select(F.col(r.column_name).alias("v")).where("v IS NOT NULL")
        below, at_or_below = col.agg(F.count_if(F.col("v") < r.value), F.count_if(F.col("v") <= r.value)).first()
        assert below <= r.p * r.n + 0.01 * r.n and at_or_below >= r.p * r.n - 0.01 * r.n, r


def test_approx_top_values_close_to_exact(spark, folder):
    from shiftboard.operators import profile as pr
    from shiftboard.sources.tables import RAW_TABLES, read_tables
    tables = read_tables(spark, folder, RAW_TABLES)
    exact = pr.long_values(tables, ("string",), lambda c, t: c, "string").groupBy(
        "table_name", "column_name", "value").count()
    est = profiling.approx_top_values_job(spark, folder)
    n = pr.long_values(tables, ("string",), lambda c, t: c, "string").groupBy("table_name", "column_name").count() \
        .withColumnRenamed("count", "N")
    joined = est.join(exact, ["table_name", "column_name", "value"]).join(n, ["table_name", "column_name"])
    assert joined.where(F.abs(F.col("est_n") - F.col("count")) > 0.01 * F.col("N")).count() == 0
