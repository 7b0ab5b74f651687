"""The daily report on hand-written tables, rule by rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from tests.golden import EXPECTED_REPORT, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def test_golden_report(tables):
    got = [tuple(r) for r in rp.agent_daily_report(tables).collect()]
    assert got == EXPECTED_REPORT


def test_golden_report_canonical(tables):
    got = [tuple(r) for r in rp.agent_daily_report_canonical(tables).collect()]
    assert got == EXPECTED_REPORT


def test_repeated_spelling_multiplies_rows_unless_canonical(spark, tables):
    extra = spark.createDataFrame([(tables["mail_messages"].first()[0], "BEFR", dt.datetime(2023, 1, 2, 10),
                                    "ADT_ANA", "103")], tables["mail_messages"].schema)
    t = dict(tables, mail_messages=tables["mail_messages"].unionByName(extra))
    ana = rp.agent_daily_report(t).where((F.col("agent") == "ana r") & (F.col("date") == dt.date(2023, 1, 2)))
    assert sorted(r.mails_befr for r in ana.collect()) == [1, 2]
    canon = rp.agent_daily_report_canonical(t).where(
        (F.col("agent") == "ana r") & (F.col("date") == dt.date(2023, 1, 2))).collect()
    assert [r.mails_befr for r in canon] == [3]


def test_undated_rows_of_one_agent_meet_in_one_report_row(spark, tables):
    ts = spark.createDataFrame([("f", 9, "férié", "Bob K", 2.0, None, None)], tables["timesheet"].schema)
    bo = spark.createDataFrame([("f", None, "adt_bob", 1.0, None, None, None, None, None, None, 3.0)],
                               tables["backoffice_tally"].schema)
    t = dict(tables, timesheet=tables["timesheet"].unionByName(ts),
             backoffice_tally=tables["backoffice_tally"].unionByName(bo))
    rows = rp.agent_daily_report(t).where(F.col("agent") == "bob k").collect()
    assert rows[-1].date is None and rows[-1].hours_fr == 2.0 and rows[-1].tally_bo == 3.0
    assert len([r for r in rows if r.date is None]) == 1


def test_unknown_and_null_agents_never_match(spark, tables):
    roster = tables["roster"].unionByName(spark.createDataFrame([("Team C", None, None)], tables["roster"].schema))
    t = dict(tables, roster=roster)
    names = {r.agent for r in rp.agent_daily_report(t).collect()}
    assert names == {"ana r", "bob k"}


def test_absent_status_counts_zero_and_total_counts_all(tables):
    row = fd.closed_case_counts(tables["closed_cases"]).collect()[0]
    assert (row.cases_closed, row.cases_spam, row.cases_total) == (2, 1, 6)
    assert row.cases_total >= row.cases_closed + row.cases_awaiting + row.cases_duplicate + row.cases_spam


def test_missing_call_block_fails_clearly(spark, tables):
    grid = tables["call_grid"].where(F.col("row_no") < 11)
    with pytest.raises(fd.MissingBlockError, match="calls_outbound"):
        fd.check_call_blocks(grid)


def test_results_do_not_depend_on_partitioning(tables):
    spread = {k: v.repartition(5) for k, v in tables.items()}
    assert sorted(map(tuple, rp.agent_daily_report(spread).collect()), key=repr) == sorted(EXPECTED_REPORT, key=repr)


def test_call_metrics_attach_within_one_sheet(tables):
    """Two sites' sheets for one month don't meet: each handled row has its own sheet's means."""
    grid = tables["call_grid"]
    once = fd.call_metrics(grid).collect()
    both = fd.call_metrics(grid.unionByName(grid.withColumn("source_file", F.lit("exports/site01/2023-01/x.xlsx")))).collect()
    assert len(once) > 0 and sorted(map(str, both)) == sorted(map(str, once * 2))
