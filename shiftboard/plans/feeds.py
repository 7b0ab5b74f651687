"""The daily feeds: one DataFrame per export kind, keyed by (date, agent login).

Each function takes the raw table(s) as DataFrames and returns the feed.  The
rules follow how the team has always counted:

* most feeds group by the raw agent text and normalize the login afterwards,
  so two spellings of one login give two rows with the same key;
* the hours sheet and the back-office tally are not aggregated at all;
* zero-filling is local to a feed, never applied to the consolidated report.

The ``*_job`` functions read the tables from a folder and are what the
command line and schedulers call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.functions import (
    any_active, duration_seconds, first_token, integer_text, is_present, norm_key, repair_mojibake, row_total,
    strip_text, text_date, to_day,
)
from shiftboard.operators.aggregate import CountSpec, guarded_count, guarded_count_if, guarded_sum, pivot_counts
from shiftboard.operators.cleaning import drop_inactive_rows, fill_when_active, fill_zero, filter_prefix
from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.operators.combine import align_outer, consolidate, expand_groups, name_to_login
from shiftboard.operators.reshape import block_rows, select_blocks, title_matches, unpivot_days
from shiftboard.sources.tables import read_table

HOURS = ("hours_fr", "hours_befr", "hours_other")
BO_COUNTS = ("sf", "oe_justified", "oe_closed", "oe_unjustified", "reminders", "shipping_labels", "coupons")

# Survey channels kept by the satisfaction feed, as the survey tool writes them.
PHONE_CHANNEL = "Téléphone"
MAIL_CHANNEL = "E-mail"
# Evaluation form types kept by the evaluation feed.
MAIL_EVAL_TYPE = "Mail 2021"
CALL_EVAL_TYPE = "Call entrant 2021"
# Case statuses reported by the closed-case feed, by output column.
CASE_STATUSES = {
    "cases_closed": "Fermée",
    "cases_awaiting": "Fermée en attente retour client",
    "cases_duplicate": "Doublon",
    "cases_spam": "Spam",
}
# Call statistics blocks used by the call feed: title fragment -> metric.
CALL_BLOCKS = {
    "Traités": "calls_handled",
    "Durée moy de traitement": "mean_handling_s",
    "Durée moy com": "mean_talk_s",
    "Sortants effectués": "calls_outbound",
}
# Prefix of agent logins; caption and total rows of a block lack it.
LOGIN_PREFIX = "adt_"

FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "production_hours": HOURS,
    "activity_tally": ("tally_ba", "tally_bo", "tally_pdd", "tally_rs"),
    "mail_volume": ("mails_befr", "mails_fr", "mails_archived"),
    "csat_scores": ("courtesy_phone", "resolution_phone", "courtesy_mail", "resolution_mail"),
    "evaluation_scores": ("evals_mail", "marks_mail", "evals_call", "marks_call"),
    "closed_case_counts": tuple(CASE_STATUSES) + ("cases_total",),
    "call_metrics": tuple(CALL_BLOCKS.values()),
}


# --------------------------------------------------------------------------- roster

def roster_snapshot(roster: DataFrame) -> DataFrame:
    """(team, login, name) with all three normalized; nothing is deduplicated or dropped."""
    return roster.select(norm_key("team").alias("team"), norm_key("login").alias("login"),
                         norm_key("attendance_name").alias("name"))


# --------------------------------------------------------------------------- hours sheet

def production_hours(timesheet: DataFrame, roster: DataFrame, small_roster: bool | None = None) -> DataFrame:
    """Worked hours per sheet row, keyed by the login the attendance name maps to.

    A row is empty, and dropped, when its date cell is blank or '0' and no
    hours are given.  Where a kept row's hours add up to more than 0, missing
    hours become 0; otherwise they stay missing.  The attendance name is
    matched against every roster entry's name (k entries give k rows); rows
    whose name is unknown are dropped.  ``roster`` is a roster snapshot.
    """
    undated = F.col("work_date").isNull() | (F.col("work_date") == "0")
    kept = fill_when_active(drop_inactive_rows(timesheet, list(HOURS), also_empty=undated), list(HOURS))
    shaped = kept.select(text_date("work_date").alias("date"), norm_key("pseudo").alias("_name"), *HOURS)
    return name_to_login(shaped, roster, small=small_roster).select("date", "agent", *HOURS)


# --------------------------------------------------------------------------- activity tallies

def tally_ba(voucher_requests: DataFrame) -> DataFrame:
    """Voucher requests with a reason, per day and raw creator spelling."""
    return CountSpec("tally_ba", "created_at", "created_by", "reason").apply(voucher_requests)


def tally_bo(backoffice_tally: DataFrame) -> DataFrame:
    """The sheet's own typed total, for every row showing any activity; not aggregated."""
    active = backoffice_tally.where(any_active(*BO_COUNTS))
    return active.select(to_day("work_date").alias("date"), norm_key("agent").alias("agent"),
                         F.col("total").alias("tally_bo"))


def tally_pdd(order_tally: DataFrame) -> DataFrame:
    """Order numbers handled per day and agent; missing-value tokens do not count."""
    return CountSpec("tally_pdd", "tally_ts", "agent", "order_no", tokens_missing=True,
                     raw_agent=False).apply(order_tally)


def tally_rs(request_tally: DataFrame) -> DataFrame:
    """Request numbers processed per day and agent; missing-value tokens do not count."""
    return CountSpec("tally_rs", "processed_at", "agent", "request_no", tokens_missing=True,
                     raw_agent=False).apply(request_tally)


def activity_tally(ba: DataFrame, bo: DataFrame, pdd: DataFrame, rs: DataFrame) -> DataFrame:
    """The four tallies side by side; a tally lacking a key stays null."""
    return consolidate([ba, bo, pdd, rs], busy_keys=True)


# --------------------------------------------------------------------------- mail

def mail_counts(mail_messages: DataFrame, archived_mails: DataFrame) -> list[DataFrame]:
    """The three mail counts, each grouped by day and raw agent spelling."""
    befr = CountSpec("mails_befr", "message_ts", "created_by", "request_no",
                     where=F.col("mailbox") == "BEFR").apply(mail_messages)
    fr = CountSpec("mails_fr", "message_ts", "created_by", "request_no",
                   where=F.col("mailbox") == "FR").apply(mail_messages)
    archived = CountSpec("mails_archived", "closed_at", "owner", "status").apply(archived_mails)
    return [befr, fr, archived]


def mail_volume(mail_messages: DataFrame, archived_mails: DataFrame) -> DataFrame:
    """BEFR, FR and archived mail per day and agent, zero-filled within the mail feed."""
    metrics = FEED_COLUMNS["mail_volume"]
    # Dates and agents are never null here (null keys are dropped before
    # counting), so plain key equality is enough.
    return fill_zero(consolidate(mail_counts(mail_messages, archived_mails), null_safe=False), list(metrics))


def mail_volume_rows(mail_messages: DataFrame, archived_mails: DataFrame) -> DataFrame:
    """Sent and archived mail rows in one layout, keyed by day and normalized login."""
    sent = (mail_messages.where(F.col("message_ts").isNotNull() & F.col("mailbox").isin("BEFR", "FR"))
            .select(to_day("message_ts").alias("date"), norm_key("created_by").alias("agent"),
                    F.col("mailbox").alias("_box"), F.col("request_no").isNotNull().alias("_counted")))
    archived = (archived_mails.where(F.col("closed_at").isNotNull())
                .select(to_day("closed_at").alias("date"), norm_key("owner").alias("agent"),
                        F.lit("ARCHIVE").alias("_box"), F.col("status").isNotNull().alias("_counted")))
    return sent.unionByName(archived).where(F.col("agent").isNotNull())


def mail_volume_totals(rows: DataFrame) -> DataFrame:
    """Per (date, agent): BEFR, FR and archived counts of :func:`mail_volume_rows` (batch or stream)."""
    counted = F.col("_counted")
    return rows.groupBy("date", "agent").agg(
        F.count_if((F.col("_box") == "BEFR") & counted).alias("mails_befr"),
        F.count_if((F.col("_box") == "FR") & counted).alias("mails_fr"),
        F.count_if((F.col("_box") == "ARCHIVE") & counted).alias("mails_archived"))


def mail_volume_canonical(mail_messages: DataFrame, archived_mails: DataFrame) -> DataFrame:
    """Mail counts per day and normalized login, spellings merged: one row per key.

    Sent and archived mail are unioned and counted in a single aggregation,
    so the busiest logins (a shared pool writes a tenth of all mail) are
    combined map-side before anything is shuffled.
    """
    return mail_volume_totals(mail_volume_rows(mail_messages, archived_mails))


# --------------------------------------------------------------------------- satisfaction

def csat_scores(csat_surveys: DataFrame, raw_agent: bool = True) -> DataFrame:
    """Courtesy and resolution sums for phone and e-mail surveys per day and owner.

    The channel label is repaired first (UTF-8 read as Latin-1).  Within a
    group, a channel whose scores are all null sums to 0 and a channel
    without surveys is null; groups with neither channel give no row.
    """
    origin = repair_mojibake("origin")
    phone = F.col("_origin") == PHONE_CHANNEL
    mail = F.col("_origin") == MAIL_CHANNEL
    agent = F.col("owner_last_name") if raw_agent else norm_key("owner_last_name")
    rows = (csat_surveys
            .where(F.col("survey_date").isNotNull() & F.col("owner_last_name").isNotNull())
            .select(to_day("survey_date").alias("date"), agent.alias("agent"), origin.alias("_origin"),
                    "courtesy", "resolution")
            .where(F.col("_origin").isin(PHONE_CHANNEL, MAIL_CHANNEL)))
    out = rows.groupBy("date", "agent").agg(
        guarded_sum(F.col("courtesy"), phone).alias("courtesy_phone"),
        guarded_sum(F.col("resolution"), phone).alias("resolution_phone"),
        guarded_sum(F.col("courtesy"), mail).alias("courtesy_mail"),
        guarded_sum(F.col("resolution"), mail).alias("resolution_mail"))
    return out.withColumn("agent", norm_key("agent")) if raw_agent else out


# --------------------------------------------------------------------------- evaluations

def evaluation_scores(evaluations: DataFrame) -> DataFrame:
    """Evaluations counted (with a form code) and marks summed, for mail and inbound calls."""
    call_type = strip_text("call_type")
    rows = (evaluations
            .select(to_day("eval_date").alias("date"), norm_key("agent").alias("agent"),
                    call_type.alias("_type"), "eval_code", "mark")
            .where(F.col("date").isNotNull() & F.col("agent").isNotNull())
            .where(F.col("_type").isin(MAIL_EVAL_TYPE, CALL_EVAL_TYPE)))
    mail = F.col("_type") == MAIL_EVAL_TYPE
    call = F.col("_type") == CALL_EVAL_TYPE
    return rows.groupBy("date", "agent").agg(
        guarded_count(F.col("eval_code"), mail).alias("evals_mail"),
        guarded_sum(F.col("mark"), mail).alias("marks_mail"),
        guarded_count(F.col("eval_code"), call).alias("evals_call"),
        guarded_sum(F.col("mark"), call).alias("marks_call"))


# --------------------------------------------------------------------------- closed cases

def closed_case_counts(closed_cases: DataFrame, raw_agent: bool = True) -> DataFrame:
    """Cases per status per day and owner, with a total over all statuses (absent status -> 0)."""
    status = strip_text("status")
    agent = F.col("owner") if raw_agent else norm_key("owner")
    rows = (closed_cases.where(F.col("closed_at").isNotNull() & F.col("owner").isNotNull())
            .select(to_day("closed_at").alias("date"), agent.alias("agent"), status.alias("_status")))
    if not raw_agent:
        rows = rows.where(F.col("agent").isNotNull())
    out = pivot_counts(rows, ["date", "agent"], "_status", CASE_STATUSES, total="cases_total")
    return out.withColumn("agent", norm_key("agent")) if raw_agent else out


# --------------------------------------------------------------------------- call statistics

class MissingBlockError(RuntimeError):
    """A call statistics sheet lacks one of the blocks the call feed needs."""


def call_cells(call_grid: DataFrame, labels: dict[str, str] = CALL_BLOCKS) -> DataFrame:
    """Long (metric, agent, date, value) cells of the wanted blocks of every sheet."""
    # Blocks are found in whole sheets, but a large sheet's cells are read by many tasks.
    chosen = select_blocks(block_rows(call_grid), labels).repartition("source_file", "row_no")
    cells = unpivot_days(chosen)
    agent = first_token("label")
    return filter_prefix(cells.withColumn("agent", agent), "agent", LOGIN_PREFIX).select(
        "source_file", "metric", "row_no", "agent", "date", "value")


def missing_call_blocks(call_grid: DataFrame, labels: dict[str, str] = CALL_BLOCKS) -> DataFrame:
    """(source_file, metric) pairs for wanted blocks a sheet does not have."""
    heads = block_rows(call_grid).where(F.col("row_no") == F.col("first_row"))
    found = heads.groupBy("source_file").agg(
        F.array_distinct(F.flatten(F.collect_set(title_matches(labels)))).alias("_found"))
    wanted = F.array(*[F.lit(m) for m in labels.values()])
    return found.select("source_file", F.explode(F.array_except(wanted, F.col("_found"))).alias("metric"))


def check_call_blocks(call_grid: DataFrame, labels: dict[str, str] = CALL_BLOCKS) -> None:
    """Fail with a clear message when a sheet lacks a wanted block."""
    found = missing_call_blocks(call_grid, labels)
    missing = found.limit(20).collect()
    if missing:
        listed = ", ".join(f"{r['source_file']}: {r['metric']}" for r in missing)
        raise MissingBlockError(f"call statistics sheets lack {found.count()} required blocks (first: {listed})")


def call_metrics(call_grid: DataFrame, labels: dict[str, str] = CALL_BLOCKS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily handled calls, mean handling and talk seconds and outbound calls per agent.

    Anchored on the handled-calls block: one row per data row and day of it,
    empty cells included; the other metrics attach by (agent, date) within the
    same sheet, every match, and agents found only in other blocks are lost.
    The cells of the four blocks are grouped once by sheet, agent and date and
    the handled rows are expanded against the other blocks' rows, which is the
    chain of left joins without shuffling the sheets once per block.  ``keep``
    may name ``source_file``, to have it in front.
    """
    cells = call_cells(call_grid, labels)
    names = list(labels.values())
    convert = {"calls_handled": integer_text, "mean_handling_s": duration_seconds,
               "mean_talk_s": duration_seconds, "calls_outbound": integer_text}
    per_metric = [F.collect_list(F.when(F.col("metric") == m, F.struct(convert[m]("value").alias(m)))).alias(f"_l{j}")
                  for j, m in enumerate(names)]
    grouped = cells.groupBy("source_file", "agent", "date").agg(*per_metric).where(F.size("_l0") > 0)
    out = expand_groups(grouped, tuple((m,) for m in names), [*keep, "date", "agent"])
    return out.select(*keep, "date", "agent", *FEED_COLUMNS["call_metrics"])


# --------------------------------------------------------------------------- jobs

def roster_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_snapshot(read_table(spark, tables_dir, "roster"))


def production_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production_hours(read_table(spark, tables_dir, "timesheet"), roster_snapshot_job(spark, tables_dir))


def tally_ba_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_ba(read_table(spark, tables_dir, "voucher_requests"))


def tally_bo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_bo(read_table(spark, tables_dir, "backoffice_tally"))


def tally_pdd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_pdd(read_table(spark, tables_dir, "order_tally"))


def tally_rs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_rs(read_table(spark, tables_dir, "request_tally"))


def activity_tally_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_tally(tally_ba_job(spark, tables_dir), tally_bo_job(spark, tables_dir),
                          tally_pdd_job(spark, tables_dir), tally_rs_job(spark, tables_dir))


def mail_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mail_volume(read_table(spark, tables_dir, "mail_messages"), read_table(spark, tables_dir, "archived_mails"))


def mail_volume_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mail_volume_canonical(read_table(spark, tables_dir, "mail_messages"),
                                 read_table(spark, tables_dir, "archived_mails"))


def closed_case_counts_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_case_counts(read_table(spark, tables_dir, "closed_cases"), raw_agent=False)


def csat_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csat_scores(read_table(spark, tables_dir, "csat_surveys"))


def evaluation_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation_scores(read_table(spark, tables_dir, "evaluations"))


def closed_case_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_case_counts(read_table(spark, tables_dir, "closed_cases"))


def call_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    grid = read_table(spark, tables_dir, "call_grid")
    check_call_blocks(grid)
    return call_metrics(grid)


def feeds_from_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven feeds (and the roster snapshot) from the raw tables, in report order."""
    roster = roster_snapshot(tables["roster"])
    return {
        "production_hours": production_hours(tables["timesheet"], roster),
        "activity_tally": activity_tally(tally_ba(tables["voucher_requests"]), tally_bo(tables["backoffice_tally"]),
                                         tally_pdd(tables["order_tally"]), tally_rs(tables["request_tally"])),
        "mail_volume": mail_volume(tables["mail_messages"], tables["archived_mails"]),
        "csat_scores": csat_scores(tables["csat_surveys"]),
        "evaluation_scores": evaluation_scores(tables["evaluations"]),
        "closed_case_counts": closed_case_counts(tables["closed_cases"]),
        "call_metrics": call_metrics(tables["call_grid"]),
    }
