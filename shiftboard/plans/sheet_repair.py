"""Hours sheets as people type them: names the roster doesn't know, and dates in either order."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftboard.functions import norm_key
from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.operators.similar import within_edits
from shiftboard.plans.feeds import HOURS
from shiftboard.sources.tables import read_table

DAY_FIRST, MONTH_FIRST, UNCLEAR = "day first", "month first", "unclear"
_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def plain_name(name: str) -> str:
    """A name without accents and with single spaces."""
    marks = (ch for ch in unicodedata.normalize("NFD", name) if unicodedata.category(ch) != "Mn")
    return " ".join("".join(marks).split())


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def name_match_suggestions(timesheet: DataFrame, roster: DataFrame, most: int = 2) -> DataFrame:
    """Roster names within ``most`` typing errors of each hours-sheet name that matches none.

    Case, accents and repeated spaces are no errors.  Every such roster name is
    listed, with the sheet rows and hours that the report loses through the
    misspelt name; names without a similar one give no row.  Rows are summed
    per name before names are compared.
    """
    known = roster.select(norm_key("attendance_name").alias("name")).where("name IS NOT NULL").distinct()
    hours = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in HOURS), F.lit(0.0))
    typed = timesheet.groupBy(norm_key("pseudo").alias("pseudo")).agg(F.count("*").alias("n_rows"), F.sum(hours).alias("hours"))
    unknown = typed.where("pseudo IS NOT NULL").join(known, F.col("pseudo") == F.col("name"), "left_anti")
    pairs = within_edits(unknown.withColumn("plain_pseudo", _plain_names("pseudo")), known.withColumn("plain_name", _plain_names("name")),
                         ("plain_pseudo", "plain_name"), most)
    return pairs.select("pseudo", "name", "distance", "n_rows", "hours")


def name_match_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_match_suggestions(read_table(spark, tables_dir, "timesheet"), read_table(spark, tables_dir, "roster"))


def file_date_orders(timesheet: DataFrame) -> DataFrame:
    """Order in which each sheet's slash dates were typed: source_file, date_order.

    The order in which more of them exist decides, as no month has a number
    above 12.  If both are equal, the one that puts more of them into the month
    of the file's folder decides; if that doesn't either, the order is unclear.
    """
    month = F.get(F.split("source_file", "/"), F.lit(2))
    dates = timesheet.select("source_file", *_slash_dates())
    inside = lambda c: F.count_if(F.date_format(c, "yyyy-MM") == month)
    counts = dates.groupBy("source_file").agg(F.count("day_first").alias("days"), F.count("month_first").alias("months"),
                                              inside("day_first").alias("days_inside"), inside("month_first").alias("months_inside"))
    order = F.expr(f"""CASE WHEN days > months THEN '{DAY_FIRST}' WHEN days < months THEN '{MONTH_FIRST}'
                       WHEN days_inside > months_inside THEN '{DAY_FIRST}' WHEN days_inside < months_inside THEN '{MONTH_FIRST}' ELSE '{UNCLEAR}' END""")
    return counts.select("source_file", order.alias("date_order"))


def _slash_dates() -> list[Column]:
    """The date of ``work_date`` read day first and month first; null where it doesn't exist."""
    part = lambda k: F.regexp_extract("work_date", _SLASH_DATE, k)
    read = lambda month, day: F.try_to_date(F.concat_ws("-", part(3), part(month), part(day)), "yyyy-M-d")
    return [read(2, 1).alias("day_first"), read(1, 2).alias("month_first")]


def dated_sheet_rows(timesheet: DataFrame) -> DataFrame:
    """The date of every hours-sheet row whose dates were typed with slashes, in the order used in its file.

    Files whose order is unclear are marked and read month first.  Only one row
    per file is shuffled and sent to the tasks.
    """
    orders = bounded_broadcast(file_date_orders(timesheet))
    rows = timesheet.select("source_file", "row_no", *_slash_dates()).join(orders, "source_file")
    return rows.select("source_file", "row_no", "date_order", F.when(F.col("date_order") == DAY_FIRST, F.col("day_first")).otherwise(F.col("month_first")).alias("date"))
