"""The daily run: stage the roster and every feed for a run date, then publish the report.

Staged feeds are written as Parquet snapshots and read back before the
report is built, which cuts the lineage between the feed jobs and the
consolidation (an executor lost during the report only recomputes from the
staged files) and gives analysts the intermediate tables per run date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from shiftboard.session import fresh_dir
from shiftboard.sources.exports import land_exports
from shiftboard.sources.snapshots import (
    WrittenOutput, read_csv_report, read_in_written_order, read_snapshot, write_csv_report, write_snapshot,
)
from shiftboard.sources.tables import read_tables

log = logging.getLogger("shiftboard")

DEFAULT_RUN_DATE = "2024-06-30"


def stage_feeds(tables: dict[str, DataFrame], root: str, run_date: str) -> dict[str, WrittenOutput]:
    """Write the roster snapshot and the seven feeds for ``run_date``."""
    spark = next(iter(tables.values())).sparkSession
    written = {"roster": write_snapshot(fd.roster_snapshot(tables["roster"]), root, "roster", run_date)}
    roster = read_snapshot(spark, root, "roster", run_date)
    staged_tables = dict(tables)
    feeds = {
        "production_hours": fd.production_hours(tables["timesheet"], roster),
        "activity_tally": fd.activity_tally(fd.tally_ba(tables["voucher_requests"]),
                                            fd.tally_bo(tables["backoffice_tally"]),
                                            fd.tally_pdd(tables["order_tally"]), fd.tally_rs(tables["request_tally"])),
        "mail_volume": fd.mail_volume(staged_tables["mail_messages"], staged_tables["archived_mails"]),
        "csat_scores": fd.csat_scores(tables["csat_surveys"]),
        "evaluation_scores": fd.evaluation_scores(tables["evaluations"]),
        "closed_case_counts": fd.closed_case_counts(tables["closed_cases"]),
        "call_metrics": fd.call_metrics(tables["call_grid"]),
    }
    for name, df in feeds.items():
        written[name] = write_snapshot(df, root, name, run_date)
    return written


def publish_report(tables: dict[str, DataFrame], root: str, run_date: str) -> dict[str, WrittenOutput]:
    """Stage every feed, build the report from the staged feeds, write it as Parquet and CSV."""
    spark = tables["roster"].sparkSession
    fd.check_call_blocks(tables["call_grid"])
    written = stage_feeds(tables, root, run_date)
    staged = {name: read_snapshot(spark, root, name, run_date) for name in rp.FEED_ORDER}
    roster = read_snapshot(spark, root, "roster", run_date)
    report = rp.report_from_feeds(staged, roster)
    written["report"] = write_snapshot(report, root, "report", run_date)
    written["report_csv"] = write_csv_report(read_in_written_order(spark, root, "report", run_date), root, run_date,
                                             compressed=True)
    return written


def run_daily_report(spark: SparkSession, tables_dir: str, root: str, run_date: str) -> dict[str, WrittenOutput]:
    """The daily run over raw tables stored in a folder."""
    return publish_report(read_tables(spark, tables_dir, rp.REPORT_TABLES), root, run_date)


def run_workbook_report(spark: SparkSession, exports_dir: str, root: str, run_date: str) -> dict[str, WrittenOutput]:
    """The daily run from a folder of monthly export workbooks, of which every kind must be there."""
    return publish_report(land_exports(spark, exports_dir, fresh_dir(spark, "exports")), root, run_date)


def run_canonical_report(spark: SparkSession, tables_dir: str, root: str, run_date: str) -> dict[str, WrittenOutput]:
    """The canonical report with its mail feed and its side tables of rejected roster logins and call rows."""
    tables = read_tables(spark, tables_dir, rp.REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    parts = rp.canonical_report_parts(tables)
    mail = fd.mail_volume_canonical(tables["mail_messages"], tables["archived_mails"])
    written = {
        "mail_volume_canonical": write_snapshot(mail, root, "mail_volume_canonical", run_date),
        "rejected_roster": write_snapshot(parts["rejected_roster"], root, "rejected_roster", run_date),
        "rejected_calls": write_snapshot(parts["rejected_calls"], root, "rejected_calls", run_date),
        "canonical_report": write_snapshot(parts["report"], root, "canonical_report", run_date),
    }
    written["canonical_report_csv"] = write_csv_report(read_snapshot(spark, root, "canonical_report", run_date),
                                                       root, run_date, name="canonical_report_csv")
    return written


def report_csv_export_job(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the daily report as CSV for a run date and return the rows read back from the files."""
    root = fresh_dir(spark, "report-export")
    tables = read_tables(spark, tables_dir, rp.REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    write_csv_report(rp.agent_daily_report(tables), root, run_date, compressed=True)
    return read_csv_report(spark, root, run_date, rp.REPORT_SCHEMA).select(*rp.REPORT_COLUMNS)
