"""The raw contact-centre tables as landed from the export workbooks.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` holding one row
per sheet row.  Reading checks that the table exists and carries the columns
the jobs need, so a missing export fails the run with a clear message instead
of producing a silently thinner report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Columns each job relies on, per raw table, in stored order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "roster": ("team", "login", "attendance_name"),
    "timesheet": ("source_file", "row_no", "work_date", "pseudo", "hours_fr", "hours_befr", "hours_other"),
    "voucher_requests": ("source_file", "created_at", "created_by", "reason"),
    "backoffice_tally": ("source_file", "work_date", "agent", "sf", "oe_justified", "oe_closed", "oe_unjustified",
                         "reminders", "shipping_labels", "coupons", "total"),
    "order_tally": ("source_file", "tally_ts", "agent", "order_no"),
    "request_tally": ("source_file", "processed_at", "agent", "request_no"),
    "mail_messages": ("source_file", "mailbox", "message_ts", "created_by", "request_no"),
    "archived_mails": ("source_file", "case_no", "closed_at", "owner", "status"),
    "closed_cases": ("source_file", "case_no", "closed_at", "owner", "status"),
    "csat_surveys": ("response_id", "source_file", "survey_date", "owner_last_name", "origin", "courtesy",
                     "resolution", "free_text"),
    "evaluations": ("source_file", "eval_date", "agent", "call_type", "eval_code", "mark"),
    "call_grid": ("source_file", "report_month", "row_no", "cells"),
}

RAW_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

# Stored types of the raw tables' columns, as the export landing writes them.
TABLE_TYPES: dict[str, dict[str, str]] = {
    "roster": {"team": "string", "login": "string", "attendance_name": "string"},
    "timesheet": {"source_file": "string", "row_no": "bigint", "work_date": "string", "pseudo": "string",
                  "hours_fr": "double", "hours_befr": "double", "hours_other": "double"},
    "voucher_requests": {"source_file": "string", "created_at": "timestamp_ntz", "created_by": "string",
                         "reason": "string"},
    "backoffice_tally": {"source_file": "string", "work_date": "timestamp_ntz", "agent": "string",
                         **{c: "double" for c in ("sf", "oe_justified", "oe_closed", "oe_unjustified", "reminders",
                                                  "shipping_labels", "coupons", "total")}},
    "order_tally": {"source_file": "string", "tally_ts": "timestamp_ntz", "agent": "string", "order_no": "string"},
    "request_tally": {"source_file": "string", "processed_at": "timestamp_ntz", "agent": "string",
                      "request_no": "string"},
    "mail_messages": {"source_file": "string", "mailbox": "string", "message_ts": "timestamp_ntz",
                      "created_by": "string", "request_no": "string"},
    "archived_mails": {"source_file": "string", "case_no": "string", "closed_at": "timestamp_ntz",
                       "owner": "string", "status": "string"},
    "closed_cases": {"source_file": "string", "case_no": "string", "closed_at": "timestamp_ntz",
                     "owner": "string", "status": "string"},
    "csat_surveys": {"response_id": "bigint", "source_file": "string", "survey_date": "timestamp_ntz",
                     "owner_last_name": "string", "origin": "string", "courtesy": "double", "resolution": "double",
                     "free_text": "string"},
    "evaluations": {"source_file": "string", "eval_date": "timestamp_ntz", "agent": "string",
                    "call_type": "string", "eval_code": "string", "mark": "double"},
    "call_grid": {"source_file": "string", "report_month": "date", "row_no": "bigint", "cells": "array<string>"},
}


class MissingInputError(RuntimeError):
    """A source table or one of its required columns is absent."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one raw table and check its required columns.

    ``columns`` defaults to the table's declared columns; only those are
    selected, so the Parquet scan reads nothing else.
    """
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as exc:
        raise MissingInputError(f"source table {name!r} not found under {folder}") from exc
    wanted = columns if columns is not None else REQUIRED_COLUMNS.get(name, tuple(df.columns))
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise MissingInputError(f"source table {name!r} lacks required columns {missing}")
    return df.select(*wanted)


def read_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
