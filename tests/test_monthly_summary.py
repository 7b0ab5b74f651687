"""Monthly summary: the Spark rollup equals a plain fold of the canonical daily rows."""

import datetime as dt
import math

import pytest

from shiftboard.plans import report as rp
from shiftboard.sources.tables import read_tables


def fold_months(daily_rows):
    """One dict per (month, login), built by walking the daily rows one at a time."""
    groups = {}
    for r in daily_rows:
        month = None if r["date"] is None else r["date"].replace(day=1)
        key = (month, r["login"], r["agent"], r["team"])
        g = groups.setdefault(key, {"active_days": 0, "sums": {}, "w": {}, "n": {}})
        if r["date"] is not None:
            g["active_days"] += 1
        for c in rp.SUMMED_METRICS:
            if r[c] is not None:
                g["sums"][c] = g["sums"].get(c, 0) + r[c]
        for c in rp.MEAN_CALL_METRICS:
            if r[c] is not None and r["calls_handled"] is not None:
                g["w"][c] = g["w"].get(c, 0.0) + r[c] * r["calls_handled"]
                g["n"][c] = g["n"].get(c, 0) + r["calls_handled"]
    out = {}
    for (month, login, agent, team), g in groups.items():
        row = {"active_days": g["active_days"]}
        for c in rp.SUMMED_METRICS:
            row[c] = g["sums"].get(c)
        for c in rp.MEAN_CALL_METRICS:
            n = g["n"].get(c)
            row[c] = g["w"][c] / n if n else None
        out[(month, login, agent, team)] = row
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_summary_matches_fold(spark, data_root, folder):
    tables = read_tables(spark, str(data_root / folder), rp.REPORT_TABLES)
    daily = rp.canonical_report_parts(tables, keep_login=True, sort=False)["report"]
    expected = fold_months([r.asDict() for r in daily.collect()])
    got = rp.agent_monthly_summary(tables).collect()
    assert list(rp.agent_monthly_summary(tables).columns) == list(rp.MONTHLY_COLUMNS)
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r["month"], r["login"], r["agent"], r["team"])]
        for c, v in want.items():
            assert close(r[c], v), (r["login"], r["month"], c, r[c], v)


def test_weighted_means_and_undated_month(spark):
    # Made-up daily rows: two days in one month with different call counts, and one undated row.
    base = {c: None for c in rp.METRICS}
    rows = [
        {**base, "date": dt.date(2024, 3, 4), "hours_fr": 2.0, "calls_handled": 10, "mean_handling_s": 100.0},
        {**base, "date": dt.date(2024, 3, 9), "hours_fr": 1.5, "calls_handled": 30, "mean_handling_s": 200.0},
        {**base, "date": None, "hours_fr": 4.0},
    ]
    columns = (*rp.REPORT_COLUMNS, "login")
    filled = [{**r, "agent": "ann", "team": "t1", "login": "adt_ann"} for r in rows]
    daily = spark.createDataFrame([tuple(r[c] for c in columns) for r in filled],
                                  schema=rp.REPORT_SCHEMA + ", login string")
    got = {r["month"]: r for r in rp.monthly_summary(daily).collect()}
    march = got[dt.date(2024, 3, 1)]
    assert march["active_days"] == 2
    assert close(march["hours_fr"], 3.5)
    assert close(march["mean_handling_s"], (100.0 * 10 + 200.0 * 30) / 40)
    assert march["mean_talk_s"] is None and march["calls_outbound"] is None
    assert got[None]["active_days"] == 0 and close(got[None]["hours_fr"], 4.0)
