"""Data-quality profiles of the raw export tables.

These answer the questions analysts ask before trusting the report: how big
is each table, which columns are empty or repeated, how values are
distributed and how columns relate.  Each job reads whole tables and returns
one long DataFrame; nothing is sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.operators import profile as pr
from shiftboard.sources.tables import RAW_TABLES, read_tables

NUMERIC_TABLES = ("timesheet", "backoffice_tally", "csat_surveys", "evaluations", "call_grid")
DOUBLE_TABLES = ("timesheet", "backoffice_tally", "csat_surveys", "evaluations")
DATED_TABLES = ("voucher_requests", "backoffice_tally", "order_tally", "request_tally", "mail_messages",
                "archived_mails", "closed_cases", "csat_surveys", "evaluations", "call_grid")


def table_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.table_shape(read_tables(spark, tables_dir, RAW_TABLES))


def column_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.column_info(read_tables(spark, tables_dir, RAW_TABLES))


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.null_counts(read_tables(spark, tables_dir, RAW_TABLES))


def rows_with_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    timesheet = read_tables(spark, tables_dir, ("timesheet",))["timesheet"]
    return pr.rows_with_nulls(timesheet, ["source_file", "row_no"])


def duplicate_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_row_count(read_tables(spark, tables_dir, RAW_TABLES))


def duplicate_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_value_counts(read_tables(spark, tables_dir, RAW_TABLES))


def describe_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.describe_columns(read_tables(spark, tables_dir, NUMERIC_TABLES))


def describe_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.describe_dates(read_tables(spark, tables_dir, DATED_TABLES))


def value_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.value_frequencies(read_tables(spark, tables_dir, RAW_TABLES))


def numeric_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.numeric_histograms(read_tables(spark, tables_dir, DOUBLE_TABLES))


def pearson_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.pearson_correlations(read_tables(spark, tables_dir, DOUBLE_TABLES))


def spearman_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.spearman_correlations(read_tables(spark, tables_dir, DOUBLE_TABLES))


def cramers_v_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.cramers_v(read_tables(spark, tables_dir, RAW_TABLES))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.column_profile(read_tables(spark, tables_dir, RAW_TABLES))


def approx_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_column_profile(read_tables(spark, tables_dir, RAW_TABLES))


def approx_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_quantiles(read_tables(spark, tables_dir, DOUBLE_TABLES))


def approx_top_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_top_values(read_tables(spark, tables_dir, RAW_TABLES))


def full_table_profile(tables: dict[str, DataFrame], top: int = 5, sample_rows: int = 5) -> DataFrame:
    """One combined profile per table as long rows ``(table_name, section, item, detail)``.

    Sections: ``overview`` (rows, columns, repeated rows), ``column`` (one
    profile per column), ``top_values``, ``histogram``, ``correlation``
    (Pearson and Spearman of double columns), ``alert`` (constant, unique or
    mostly missing columns) and ``sample`` (the first rows in stored order).
    ``detail`` is a JSON object.
    """
    def rows(df, section, item, fields):
        return df.select("table_name", F.lit(section).alias("section"), item.alias("item"),
                         F.to_json(F.struct(*fields)).alias("detail"))

    shape = pr.table_shape(tables).join(pr.duplicate_row_count(tables), "table_name")
    parts = [rows(shape, "overview", F.lit("shape"), ["n_rows", "n_columns", "duplicate_rows"])]
    prof = pr.column_profile(tables)
    stat_cols = [c for c in prof.columns if c not in ("table_name", "column_name")]
    parts.append(rows(prof, "column", F.col("column_name"), stat_cols))
    freq = pr.value_frequencies(tables, top)
    parts.append(rows(freq, "top_values", F.concat_ws("#", "column_name", F.col("rank").cast("string")),
                      ["column_name", "rank", "value", "n", "share"]))
    doubles = {t: df for t, df in tables.items() if pr.columns_of(df, ("double",))}
    if doubles:
        hist = pr.numeric_histograms(doubles)
        parts.append(rows(hist, "histogram", F.concat_ws("#", "column_name", F.col("bin").cast("string")),
                          ["column_name", "bin", "lower", "upper", "n"]))
        pearson = pr.pearson_correlations(doubles)
        spearman = pr.spearman_correlations(doubles)
        if pearson is not None:
            corr = pearson.join(spearman, ["table_name", "column_a", "column_b"], "full")
            parts.append(rows(corr, "correlation", F.concat_ws("~", "column_a", "column_b"),
                              ["column_a", "column_b", pearson["n_pairs"].alias("n_pairs"), "pearson", "spearman"]))
    alerts = prof.select("table_name", "column_name", F.explode(F.array(
        F.when(F.col("is_constant"), F.lit("constant")), F.when(F.col("is_unique"), F.lit("unique")),
        F.when(F.col("mostly_missing"), F.lit("mostly_missing")))).alias("alert")).where(F.col("alert").isNotNull())
    parts.append(rows(alerts, "alert", F.concat_ws("#", "column_name", "alert"), ["column_name", "alert"]))
    for t, df in tables.items():
        order = [c for c in ("source_file", "row_no") if c in df.columns] or df.columns[:1]
        sample = df.orderBy(*order).limit(sample_rows).withColumn("table_name", F.lit(t)).withColumn(
            "_i", F.row_number().over(Window.orderBy(*order)))
        parts.append(rows(sample, "sample", F.col("_i").cast("string"), [F.col(f"`{c}`") for c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b), parts)


def full_table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_table_profile(read_tables(spark, tables_dir, RAW_TABLES))
