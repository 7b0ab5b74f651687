"""Accounts of what becomes of exported rows: their outcome, the hours they support, and the past days they change.

The daily report drops rows silently (undated, unknown agents, other channels)
and a later export month can change days that were already published.  These
jobs show both, so that rows can be corrected and past months restated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.functions import any_active, is_present, norm_key, repair_mojibake, row_total, strip_text, text_date, to_day
from shiftboard.operators.broadcast import bounded_broadcast, fits_broadcast
from shiftboard.operators.cleaning import drop_inactive_rows
from shiftboard.operators.combine import restrict_to_logins
from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from shiftboard.plans.quality import AGENT_COLUMNS, DATE_COLUMNS
from shiftboard.session import fresh_dir
from shiftboard.sources.snapshots import write_snapshot
from shiftboard.sources.tables import read_tables

# --------------------------------------------------------------------------- outcome of every row

# Tables whose undated rows still reach the report.
UNDATED_REPORTED = ("timesheet", "backoffice_tally")


def _inactive(table: str) -> Column:
    if table == "timesheet":
        return (F.col("work_date").isNull() | (F.col("work_date") == "0")) & ~any_active(*fd.HOURS)
    return ~any_active(*fd.BO_COUNTS) if table == "backoffice_tally" else F.lit(False)


def _reported_kind(table: str) -> Column:
    kinds = {"mail_messages": (F.col("mailbox"), ("BEFR", "FR")),
             "csat_surveys": (repair_mojibake("origin"), (fd.PHONE_CHANNEL, fd.MAIL_CHANNEL)),
             "evaluations": (strip_text("call_type"), (fd.MAIL_EVAL_TYPE, fd.CALL_EVAL_TYPE))}
    if table not in kinds:
        return F.lit(True)
    label, wanted = kinds[table]
    return F.coalesce(label.isin(*wanted), F.lit(False))


def _counted(table: str) -> Column:
    values = {"voucher_requests": F.col("reason").isNotNull, "mail_messages": F.col("request_no").isNotNull,
              "archived_mails": F.col("status").isNotNull, "order_tally": lambda: is_present("order_no"),
              "request_tally": lambda: is_present("request_no")}
    return values[table]() if table in values else F.lit(True)


def row_outcomes(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each activity table's rows with an ``outcome``: 'reported', or the first reason why the daily report lacks them.

    In order: 'empty' (no activity on it), 'undated', 'no agent', 'other kind'
    (a mailbox, channel or form the report leaves out), 'unknown agent' (no
    roster row with a login matches) and 'uncounted' (the counted value is missing).
    """
    roster = fd.roster_snapshot(tables["roster"]).where(F.col("login").isNotNull())
    small = fits_broadcast(roster)
    out = {}
    for table, (column, kind) in AGENT_COLUMNS.items():
        rows, day = tables[table], DATE_COLUMNS[table]
        known = bounded_broadcast(roster.select(F.col(kind).alias("_known")).distinct(), small=small)
        undated = F.lit(False) if table in UNDATED_REPORTED else F.col(day).isNull()
        agent = norm_key(column)
        outcome = (F.when(_inactive(table), "empty").when(undated, "undated").when(agent.isNull(), "no agent")
                   .when(~_reported_kind(table), "other kind").when(F.col("_known").isNull(), "unknown agent")
                   .when(~_counted(table), "uncounted").otherwise("reported"))
        out[table] = rows.join(known, agent == F.col("_known"), "left").select(*rows.columns, outcome.alias("outcome"))
    return out


def export_row_outcomes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, export file and outcome; a file's counts add up to all its rows."""
    counts = [rows.groupBy("source_file", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(table).alias("table_name"), "source_file", "outcome", "n_rows")
              for table, rows in row_outcomes(tables).items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def quarantine_rows(tables: dict[str, DataFrame], root: str, run_date: str) -> None:
    """Write every row the report lacks, with its values and outcome, as ``quarantine_<table>`` under ``root``."""
    for table, rows in row_outcomes(tables).items():
        write_snapshot(rows.where(F.col("outcome") != "reported"), root, f"quarantine_{table}", run_date)


def export_row_outcomes_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                            run_date: str = "2024-06-30") -> DataFrame:
    """Set the lost rows aside under ``root`` (a new shared folder if none is given) and count all rows by outcome."""
    tables = read_tables(spark, tables_dir, ("roster",) + tuple(AGENT_COLUMNS))
    quarantine_rows(tables, root or fresh_dir(spark, "quarantine"), run_date)
    return export_row_outcomes(tables)


# --------------------------------------------------------------------------- declared hours and recorded actions

ACTIONS = {"voucher_requests": ("created_at", "created_by"), "mail_messages": ("message_ts", "created_by"),
           "archived_mails": ("closed_at", "owner"), "closed_cases": ("closed_at", "owner")}


def action_spans(actions: DataFrame) -> DataFrame:
    """Per date and agent of (agent, at) rows: number of actions, first and last, and the longest gap in hours.

    A shared login can hold a large part of all actions, so gaps are first
    found within each minute and then between the at most 1,440 minutes of a day.
    """
    times = actions.groupBy("agent", "at").agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"date": to_day("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    times = times.withColumn("micros", F.col("minute") * F.lit(60_000_000).cast("bigint") + (F.expr("extract(SECOND FROM at)") * 1_000_000).cast("bigint"))
    gap = lambda first, last, *keys: F.col(first) - F.lag(last).over(Window.partitionBy("date", "agent", *keys).orderBy(first))
    minutes = times.withColumn("gap", gap("micros", "micros", "minute")).groupBy("date", "agent", "minute").agg(
        F.sum("n").alias("n"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.min("micros").alias("first"), F.max("micros").alias("last"), F.max("gap").alias("gap"))
    return minutes.withColumn("gap", F.greatest("gap", gap("first", "last"))).groupBy("date", "agent").agg(
        F.sum("n").alias("n_actions"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        (F.coalesce(F.max("gap"), F.lit(0)) / 3_600_000_000).alias("longest_gap_h"))


def declared_hours_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared hours beside recorded actions, one row per date and login with either.

    ``declared_hours`` is null where nothing was declared, and ``first_at``,
    ``last_at`` and ``longest_gap_h`` where nothing was recorded.  Sheet rows
    count once per login that carries their name, repeated rows each time.
    """
    roster = fd.roster_snapshot(tables["roster"]).where(F.col("login").isNotNull())
    small = fits_broadcast(roster)
    undated = F.col("work_date").isNull() | (F.col("work_date") == "0")
    sheet = drop_inactive_rows(tables["timesheet"], list(fd.HOURS), also_empty=undated).select(
        text_date("work_date").alias("date"), norm_key("pseudo").alias("_name"), row_total(*fd.HOURS).alias("hours"))
    declared = (sheet.where(F.col("date").isNotNull()).join(bounded_broadcast(rp.roster_names(roster), small=small), "_name")
                .groupBy("date", "agent").agg(F.sum("hours").alias("declared_hours")))
    logins = bounded_broadcast(roster.select("login").distinct(), small=small)
    actions = reduce(lambda a, b: a.unionByName(b), [
        tables[t].where(F.col(at).isNotNull()).select(norm_key(agent).alias("agent"), F.col(at).alias("at"))
        for t, (at, agent) in ACTIONS.items()])
    found = declared.join(action_spans(restrict_to_logins(actions, logins)), ["date", "agent"], "full")
    return found.select("date", "agent", "declared_hours", F.coalesce("n_actions", F.lit(0)).alias("n_actions"),
                        "first_at", "last_at", "longest_gap_h")


def declared_hours_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return declared_hours_check(read_tables(spark, tables_dir, ("roster", "timesheet") + tuple(ACTIONS)))


# --------------------------------------------------------------------------- changes to published days

CALL_COUNTS = ("calls_handled", "calls_outbound")


def export_month(source_file: str = "source_file") -> Column:
    """'2024-03' of ``exports/site01/2024-03/<workbook>``; null for paths without a month there."""
    part = F.try_element_at(F.split(source_file, "/"), F.lit(3))
    return F.when(part.rlike(r"^[0-9]{4}-[0-9]{2}\z"), part)


def _before_and_after(partials: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Totals of additive ``columns`` per (date, agent) up to each export month, without it (``_new`` false) and with it."""
    upto = Window.partitionBy("date", "agent").orderBy("_month")
    totals = lambda last: F.struct(F.lit(last == 0).alias("_new"), *[
        F.sum(c).over(upto.rowsBetween(Window.unboundedPreceding, last)).alias(c) for c in columns])
    both = partials.select("_month", "date", "agent", totals(-1).alias("_before"), totals(0).alias("_after"))
    return both.select("_month", "date", "agent", F.inline(F.array("_before", "_after")))


def _long_metrics(df: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in metrics])
    return df.select("_month", "date", "agent", "_new", F.explode(pairs).alias("_m")).select("_month", "date", "agent", "_new", "_m.*")


def report_restatements(tables: dict[str, DataFrame]) -> DataFrame:
    """Daily figures of the canonical report that each export month changes on days before it, with old and new value.

    The report's sources are added up once per export month, day and login.  A
    month changes only days it has rows for, so each such day's figures
    are compared without and with that month, and no report is built twice.
    Missing figures count as 0.  The first month found has nothing to change.
    """
    tables = {t: df if t == "roster" else df.where(export_month().isNotNull()) for t, df in tables.items()}
    roster = fd.roster_snapshot(tables["roster"])
    small = fits_broadcast(roster)
    logins = bounded_broadcast(rp.unique_roster(roster).select("login"), small=small)
    rows = restrict_to_logins(rp.canonical_source_rows(tables, rp.roster_names(roster), small_roster=small), logins)
    dated = rows.where(F.col("date").isNotNull()).withColumn("_month", export_month())
    partials = _before_and_after(rp.canonical_partials(dated, ("_month",)), rp.PARTIAL_COLUMNS)
    metrics = rp.canonical_finalize(partials, ("_month", "_new"))
    long = _long_metrics(metrics, tuple(c for c in metrics.columns if c in rp.SUMMED_METRICS))

    # The canonical report leaves out call rows whose day and login repeat.
    calls = restrict_to_logins(fd.call_metrics(tables["call_grid"], keep=("source_file",)), logins)
    calls = calls.groupBy(export_month().alias("_month"), "date", "agent").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in CALL_COUNTS])
    calls = _before_and_after(calls.where(F.col("date").isNotNull()), ("_rows",) + CALL_COUNTS)
    calls = calls.withColumns({c: F.when(F.col("_rows") == 1, F.col(c)) for c in CALL_COUNTS})

    months = [df.agg(F.min(export_month()).alias("_first")) for t, df in tables.items() if t != "roster"]
    first = reduce(lambda a, b: a.unionByName(b), months).agg(F.min("_first").alias("_first"))
    changed = long.unionByName(_long_metrics(calls, CALL_COUNTS)).where(F.date_format("date", "yyyy-MM") < F.col("_month"))
    changed = changed.groupBy("_month", "date", "agent", "metric").agg(
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("_new"), F.col("value"))).alias("new_value"))
    changed = changed.where(F.abs(F.col("new_value") - F.col("old_value")) > 0.000001)
    return changed.where(F.col("_month") > first.scalar()).select(
        F.col("_month").alias("export_month"), "date", F.col("agent").alias("login"), "metric", "old_value", "new_value")


def report_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_restatements(read_tables(spark, tables_dir, rp.REPORT_TABLES))
