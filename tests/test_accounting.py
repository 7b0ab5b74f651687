"""Restated figures against whole reports of each export month; quarantined rows; gaps of a busy login."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shiftboard.plans import accounting
from shiftboard.plans import report as rp
from tests.golden import golden_tables


def late_exports(spark):
    """The small tables, and two later export months that bring some of their rows again (made up for the tests)."""
    out = {}
    for name, df in golden_tables(spark).items():
        if name != "roster":
            file = lambda month: df.withColumn("source_file", F.regexp_replace("source_file", "2023-01", month))
            df = df.unionByName(file("2023-02")) if name not in ("mail_messages", "evaluations") else df
            df = df.unionByName(file("2023-04")) if name in ("timesheet", "evaluations", "mail_messages") else df
        out[name] = df
    return out


def test_restatements_equal_the_difference_of_whole_reports(spark):
    tables = late_exports(spark)
    months, reports = ["2023-01", "2023-02", "2023-04"], []
    metrics = rp.SUMMED_METRICS
    for month in months:
        upto = {t: df if t == "roster" else df.where(F.split("source_file", "/")[2] <= month) for t, df in tables.items()}
        rows = rp.canonical_report_parts(upto, keep_login=True, sort=False)["report"].where("date IS NOT NULL").collect()
        reports.append({(r.date, r.login, m): float(r[m] or 0) for r in rows for m in metrics})
    expected = set()
    for month, old, new in zip(months[1:], reports, reports[1:]):
        for key in old.keys() | new.keys():
            before, after = old.get(key, 0.0), new.get(key, 0.0)
            if abs(before - after) > 1e-6 and key[0].strftime("%Y-%m") < month:
                expected.add((month, *key, before, after))
    got = [tuple(r) for r in accounting.report_restatements(tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    # Repeated call rows leave the canonical report, so these counts fall to 0.
    assert any(m == "calls_handled" and after == 0 for _, _, _, m, _, after in got)


def test_longest_gap_within_and_between_minutes(spark):
    start = datetime(2024, 3, 31, 1, 59, 1)  # clocks change this night in much of Europe
    seconds = [0, 0, 50, 58, 70]
    rows = [("a", start + timedelta(seconds=s)) for s in seconds] + [("b", start), ("c", start), ("c", start + timedelta(hours=3))]
    found = accounting.action_spans(spark.createDataFrame(rows, "agent string, at timestamp_ntz")).collect()
    assert {r.agent: (r.n_actions, round(r.longest_gap_h * 3600, 6)) for r in found} == {"a": (5, 50.0), "b": (1, 0.0), "c": (2, 10800.0)}
