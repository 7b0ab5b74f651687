"""Export drift, team output, ticket handovers and reconciliation on small made-up rows."""

import random
import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftboard.functions import norm_key
from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from shiftboard.plans import trends
from shiftboard.sources.tables import read_table


def test_drift_compares_each_month_with_the_one_before(spark):
    rows = [("x/y/2024-01/f", "a", 0.0, 1), ("x/y/2024-01/f", None, -0.0, 1), ("x/y/2024-03/f", "a", None, 1),
            ("x/y/2024-03/g", "A", 0.0, 1), ("x/y", "lost", 5.0, 1), (None, "lost", 5.0, 1)]
    table = spark.createDataFrame(rows, "source_file string, label string, amount double, n int")
    found = {(r.column_name, r.month): tuple(r)[3:] for r in trends.monthly_export_drift({"t": table, "none": table.limit(0)}).collect()}
    assert found == {("label", "2024-01"): (2, 0.5, None, None), ("amount", "2024-01"): (2, 0.0, None, None),
                     ("label", "2024-03"): (2, 0.0, 0.5, 0.5), ("amount", "2024-03"): (2, 0.5, 0.5, 0.0)}


def test_teams_are_compared_per_hour(spark):
    numbers = [c for c in rp.REPORT_COLUMNS if c not in ("date", "agent", "team")]
    rows = [(date(2024, 1, 2), "r", 4.0, 8.0), (date(2024, 1, 9), "r", None, 4.0), (date(2024, 1, 2), None, 1.0, 1.0), (None, "r", 2.0, 0.0)]
    table = spark.createDataFrame(rows, "date date, team string, hours_fr double, tally_ba double")
    table = table.selectExpr("*", *[f"cast(null as double) AS {c}" for c in numbers if c not in table.columns])
    found = {(r.month, r.team, r.metric): tuple(r)[3:] for r in trends.team_productivity(table).collect()}
    assert len(found) == 3 * 14
    assert found[date(2024, 1, 1), "r", "tally_ba"] == (4.0, 12.0, 3.0, pytest.approx(3 / (13 / 5)))
    assert found[None, "r", "tally_ba"] == (2.0, 0.0, 0.0, None)


def test_handovers_equal_a_walk_through_each_ticket(spark):
    rng = random.Random(4)
    times = [None] + [datetime(2024, 1, d, h) for d in (1, 2, 5) for h in (0, 12, 23)]
    rows = [(rng.choice(["1", "2", "3", None]), rng.choice([None, "Ann", " ann ", "bob", "Éva"]), rng.choice(times)) for _ in range(90)]
    rows += [("4", None, None), ("5", "ann", None)]
    tickets = defaultdict(list)
    for ticket, agent, at in rows:
        tickets[ticket].append((at, agent and agent.strip().lower()))
    found = trends.ticket_handovers(spark.createDataFrame(rows, "request_no string, created_by string, message_ts timestamp_ntz")).collect()
    assert {r.request_no for r in found} == set(tickets) - {None}
    for row in found:
        own = tickets[row.request_no]
        placed = sorted(x for x in own if None not in x)
        at = [t for t, _ in own if t]
        assert tuple(row)[1:] == (len(own), len({a for _, a in own if a}), sum(a[1] != b[1] for a, b in zip(placed, placed[1:])),
                                  min(at, default=None), max(at, default=None))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reconciliation_equals_sums_over_the_report_and_its_feeds(spark, data_root, folder):
    tables = str(data_root / folder)
    found = {r.metric: r for r in trends.report_reconciliation_job(spark, tables).collect()}
    assert set(found) == set(trends.ADDITIVE_METRICS)
    reported = rp.agent_daily_report_job(spark, tables).agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in found]).first()
    roster = fd.roster_snapshot_job(spark, tables).collect()
    logins, names = {r.login for r in roster} - {None}, {r.name for r in roster if r.login is not None} - {None}
    hours = read_table(spark, tables, "timesheet").select(norm_key("pseudo").alias("agent"), *fd.HOURS)
    feeds = [(hours, names)] + [(job(spark, tables), logins) for job in (
        fd.tally_ba_job, fd.tally_bo_job, fd.tally_pdd_job, fd.tally_rs_job, fd.mail_volume_canonical_job, fd.csat_scores_job,
        fd.evaluation_scores_job, fd.closed_case_counts_job, fd.call_metrics_job)]
    for feed, known in feeds:
        rows = feed.collect()
        for metric in set(feed.columns) & set(found):
            total = lambda own: float(sum(r[metric] or 0 for r in own))
            kept = total(r for r in rows if r.agent in known)
            assert tuple(found[metric])[1:4] == pytest.approx((total(rows), kept, reported[metric] or 0.0))
            assert found[metric].inflation == (pytest.approx((reported[metric] or 0.0) / kept) if kept else None)


def test_reconciliation_takes_more_tasks_for_more_rows(spark, sf_tiny, monkeypatch):
    before = trends.report_reconciliation_job(spark, sf_tiny).collect()
    monkeypatch.setattr(trends, "ROWS_PER_TASK", 100)
    n_rows = sum(read_table(spark, sf_tiny, name).count() for name in rp.REPORT_TABLES)
    report = trends.report_reconciliation_job(spark, sf_tiny)
    assert f"hashpartitioning(date, agent, {1 + n_rows // 100})" in re.sub(r"#\d+", "", report._jdf.queryExecution().toString())
    assert {r.metric: r.report_total for r in report.collect()} == pytest.approx({r.metric: r.report_total for r in before})
