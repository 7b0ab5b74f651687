"""Values at the edge of what the column functions and profiles accept, on rows made up for the tests."""

from pyspark.sql import functions as F

from shiftboard.functions.dates import day_of_month_date
from shiftboard.functions.numbers import duration_seconds, integer_text
from shiftboard.functions.text import repair_mojibake
from shiftboard.operators import profile


def test_trailing_line_breaks_are_not_part_of_a_number_or_label(spark):
    rows = spark.createDataFrame([("5\n", "00:03:25\n", "é ")], "n string, t string, s string")
    month = F.lit("2024-01-01").cast("date")
    row = rows.select(integer_text("n").alias("n"), duration_seconds("t").alias("t"), repair_mojibake("s").alias("s"), day_of_month_date(F.col("n"), month).alias("d")).first()
    assert (row.n, row.t, row.s, row.d) == (None, None, "é ", None)


def test_profiles_of_empty_tables_nulls_and_pairs_without_common_rows(spark):
    empty = spark.createDataFrame([], "a double, s string")
    assert {(r.n_rows, r.missing_share) for r in profile.column_profile({"t": empty}).collect()} == {(0, None)}
    rows = spark.createDataFrame([(1.0, None, "x", None), (2.0, None, "y", None), (None, 1.0, None, "p"), (None, 2.0, "", "q")], "a double, b double, s string, u string")
    found = profile.spearman_correlations({"t": rows}).collect()
    assert [(r.column_a, r.column_b, r.n_pairs, r.spearman) for r in found] == [("a", "b", 0, None)]
    apart = rows.withColumn("s", F.when(F.col("u").isNull(), F.col("s")))
    assert [(r.n_pairs, r.cramers_v) for r in profile.cramers_v({"t": apart}).collect()] == [(0, None)]
    assert profile.cramers_v({"t": apart.limit(0)}).schema == profile.cramers_v({"t": apart}).schema
    top = profile.approx_top_values({"t": rows}).collect()
    assert {(r.column_name, r.value) for r in top} == {("s", "x"), ("s", "y"), ("s", ""), ("u", "p"), ("u", "q")}
    distinct = {r.column_name: round(r.approx_distinct) for r in profile.approx_column_profile({"t": rows}).collect()}
    assert distinct["s"] == 3


def test_spearman_of_many_equal_values_is_not_null(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") == 7, 1.0).otherwise(0.0).alias("a"), F.when(F.col("id") == 7, 5.0).otherwise(2.0).alias("b"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert abs(profile.spearman_correlations({"t": rows}).first().spearman - 1) < 1e-9
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
