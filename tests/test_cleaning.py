"""Cleaning operators on small hand-made rows."""

import tempfile

import pytest

from shiftboard.operators.aggregate import pivot_counts
from shiftboard.operators.cleaning import (
    cast_counts, clean_headers, conform_columns, drop_inactive_rows, fill_when_active, fill_zero, filter_prefix,
    keys_first,
)


def test_conform_columns_renames_and_fails_on_missing(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`Log SF` long, `EQUIPE` string, x double")
    assert conform_columns(df, {"EQUIPE": "team", "Log SF": "login"}).columns == ["team", "login"]
    with pytest.raises(KeyError):
        conform_columns(df, {"Fiche": "name"})


def test_clean_headers():
    assert clean_headers([" DATE ", "OE clôturées", "TOTAL"]) == ["DATE", "OE clôturées", "TOTAL"]


def test_filter_prefix_is_literal(spark):
    df = spark.createDataFrame([("adt_x",), ("adtzx",), (None,), ("total",)], "a string")
    assert [r.a for r in filter_prefix(df, "a", "adt_").collect()] == ["adt_x"]


def test_drop_and_fill_rules(spark):
    df = spark.createDataFrame([(None, 0.0, None), ("d", None, None), (None, 2.0, None), ("d", 2.0, -2.0)],
                               "d string, a double, b double")
    kept = drop_inactive_rows(df, ["a", "b"], also_empty=df["d"].isNull())
    assert kept.count() == 3
    filled = sorted((tuple(r) for r in fill_when_active(kept, ["a", "b"]).collect()), key=repr)
    assert filled == sorted([("d", None, None), (None, 2.0, 0.0), ("d", 2.0, -2.0)], key=repr)


def test_fill_zero_cast_counts_keys_first(spark):
    df = spark.createDataFrame([(None, "k", 1)], "n int, key string, h int")
    out = keys_first(cast_counts(fill_zero(df, ["n"]), ["n"]), ["key"], drop=["h"])
    assert out.columns == ["key", "n"] and out.first().n == 0 and dict(out.dtypes)["n"] == "bigint"


def test_pivot_counts_absent_label_is_zero(spark):
    df = spark.createDataFrame([("k", "Fermée"), ("k", None), ("k", "Autre")], "key string, s string")
    row = pivot_counts(df, ["key"], "s", {"closed": "Fermée", "spam": "Spam"}).first()
    assert (row.closed, row.spam, row.total) == (1, 0, 3)
