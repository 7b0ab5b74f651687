"""Column functions on small hand-made rows, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftboard.functions import (
    WHITESPACE, day_of_month_date, duration_seconds, first_token, integer_text, is_present, norm_key,
    repair_mojibake, text_date,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_whitespace_set_matches_python():
    assert len(WHITESPACE) == 29
    assert "\t" in WHITESPACE and "\u00a0" in WHITESPACE and "\u3000" in WHITESPACE


def test_norm_key_strips_unicode_space_and_lowers(spark):
    rows = one_col(spark, ["\tADT_X\u00a0", " adt_x ", "Ana  R", None, " Éva\u3000", ""]) \
        .select(norm_key("v").alias("k")).collect()
    assert [r.k for r in rows] == ["adt_x", "adt_x", "ana  r", None, "éva", ""]


def test_norm_key_is_idempotent(spark):
    df = one_col(spark, ["\u00a0MiXeD Case\t", " x ", None])
    once = df.select(norm_key("v").alias("k"))
    twice = once.select(norm_key("k").alias("k"))
    assert once.collect() == twice.collect()


def test_first_token(spark):
    rows = one_col(spark, [" ADT_ANA Ana R", "Total", None]).select(first_token("v").alias("t")).collect()
    assert [r.t for r in rows] == ["adt_ana", "total", None]


def test_repair_mojibake_leaves_correct_text(spark):
    values = ["TÃ©lÃ©phone", "Téléphone", "€", "E-mail", None, "FermÃ©e ", ""]
    rows = one_col(spark, values).select(repair_mojibake("v").alias("r")).collect()
    assert [r.r for r in rows] == ["Téléphone", "Téléphone", "€", "E-mail", None, "Fermée ", ""]


def test_repair_mojibake_strict_fails_on_unrepairable(spark):
    df = one_col(spark, ["€"]).select(repair_mojibake("v", strict=True).alias("r"))
    with pytest.raises(Exception):
        df.collect()
    ok = one_col(spark, ["TÃ©lÃ©phone", None]).select(repair_mojibake("v", strict=True).alias("r")).collect()
    assert [r.r for r in ok] == ["Téléphone", None]


def test_text_date_accepts_only_iso_day_text(spark):
    values = ["2024-01-02 00:00:00", "2024-01-03", "0", "férié", None, "02/01/2023", "44927", "2024-02-30"]
    rows = one_col(spark, values).select(text_date("v").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), None, None, None, None, None, None]


def test_duration_seconds(spark):
    values = ["00:03:25", "25:00:00", "0:03:25.5", "1 days 02:00:00", "bad", None, "12", "00:75:00"]
    rows = one_col(spark, values).select(duration_seconds("v").alias("s")).collect()
    assert [r.s for r in rows] == [205.0, 90000.0, 205.5, 93600.0, None, None, None, None]


def test_duration_strict_fails(spark):
    with pytest.raises(Exception):
        one_col(spark, ["bad"]).select(duration_seconds("v", strict=True)).collect()


def test_integer_text(spark):
    rows = one_col(spark, ["35", "-2", "00:03:25", "", None, "3.5"]).select(integer_text("v").alias("n")).collect()
    assert [r.n for r in rows] == [35, -2, None, None, None, None]


def test_day_headers(spark):
    df = spark.createDataFrame([(h, dt.date(2024, 2, 1)) for h in ["0", "07", "29", "30", "32", "Total", None]],
                               "h string, m date")
    rows = df.select(day_of_month_date(F.col("h"), F.col("m")).alias("d")).collect()
    assert [r.d for r in rows] == [None, dt.date(2024, 2, 7), dt.date(2024, 2, 29), None, None, None, None]


def test_missing_tokens(spark):
    values = ["CMD1", "N/A", "#N/A", "", " N/A", None, "null", "None"]
    rows = one_col(spark, values).select(is_present("v").alias("p")).collect()
    assert [r.p for r in rows] == [True, False, False, False, True, False, False, False]
