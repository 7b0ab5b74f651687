"""The consolidated daily agent report.

Default form: the seven feeds are lined up on (date, agent) exactly as the
feeds define them (repeated keys multiply, null dates match null dates), the
login is translated to the attendance name through the roster and the team is
added.  Only rostered logins can survive that translation, so feed rows of
unknown or null agents are removed before the feeds are combined; this is the
same result with far less data moving through the joins.

Canonical form (``agent_daily_report_canonical``): keys are normalized before
any grouping, every feed is reduced to one row per key, ambiguous roster
logins and repeated call rows are rejected, and the whole report is one union
of prepared source rows followed by one aggregation per (date, login).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.functions import (
    any_active, is_present, norm_key, repair_mojibake, row_total, strip_text, text_date, to_day,
)
from shiftboard.operators.aggregate import guarded_count, guarded_count_if, guarded_sum
from shiftboard.operators.broadcast import bounded_broadcast, fits_broadcast
from shiftboard.operators.combine import cut_groups, enrich_with_roster, expand_groups, group_in_parts, restrict_to_logins
from shiftboard.plans import feeds as fd
from shiftboard.sources.tables import read_tables

FEED_ORDER = ("production_hours", "activity_tally", "mail_volume", "csat_scores", "evaluation_scores",
              "closed_case_counts", "call_metrics")
METRICS: tuple[str, ...] = tuple(c for f in FEED_ORDER for c in fd.FEED_COLUMNS[f])
REPORT_COLUMNS: tuple[str, ...] = ("date", "agent") + METRICS + ("team",)
REPORT_SCHEMA = ", ".join(
    ["date date", "agent string"]
    + [f"{c} {'bigint' if c.startswith(('tally_ba', 'tally_pdd', 'tally_rs', 'mails_', 'evals_', 'cases_', 'calls_')) else 'double'}"
       for c in METRICS]
    + ["team string"])

REPORT_TABLES = ("roster", "timesheet", "voucher_requests", "backoffice_tally", "order_tally", "request_tally",
                 "mail_messages", "archived_mails", "csat_surveys", "evaluations", "closed_cases", "call_grid")


def sort_report(report: DataFrame) -> DataFrame:
    """By attendance name, then date, ascending with nulls last."""
    return report.orderBy(F.col("agent").asc_nulls_last(), F.col("date").asc_nulls_last())


def report_from_feeds(feeds: dict[str, DataFrame], roster: DataFrame, small_roster: bool | None = None) -> DataFrame:
    """Line the feeds up on (date, agent), translate logins to names and sort.

    ``feeds`` maps feed names to feed DataFrames, the four tallies together as
    ``activity_tally`` or one by one; ``roster`` is a roster snapshot.  Feed
    rows of logins the roster does not know are dropped first (the name
    translation would drop them anyway).  The feeds are gathered per key in
    bounded parts, these compact groups are translated through the roster and
    sorted, and only then expanded into the repeated-key products, so the
    global sort moves few rows per key instead of every product row.
    """
    if small_roster is None:
        small_roster = fits_broadcast(roster)
    logins = bounded_broadcast(roster.select("login").where(F.col("login").isNotNull()).distinct(), small=small_roster)
    parts = [restrict_to_logins(feed, logins) for feed in feeds.values()]
    grouped = group_in_parts(parts)
    named = cut_groups(enrich_with_roster(grouped.groups, roster, small=small_roster), len(grouped.metric_sets))
    # Sort the compact per-key groups, not the expanded rows: an explicit range
    # partitioning keeps the configured task count (byte-based coalescing would
    # squeeze the small groups, and so the whole expansion, into a few tasks),
    # and the expansion keeps the order within and across partitions.
    tasks = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("agent").asc_nulls_last(), F.col("date").asc_nulls_last()]
    ordered = named.repartitionByRange(tasks, *order, "_part", "_cut").sortWithinPartitions(*order)
    return expand_groups(ordered, grouped.metric_sets, ["date", "agent", "team"]).select(*REPORT_COLUMNS)


def agent_daily_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The default daily report from the raw tables."""
    roster = fd.roster_snapshot(tables["roster"])
    small = fits_broadcast(roster)
    feeds = {
        "production_hours": fd.production_hours(tables["timesheet"], roster, small_roster=small),
        # One by one: their combination is part of the report's own.
        "tally_ba": fd.tally_ba(tables["voucher_requests"]),
        "tally_bo": fd.tally_bo(tables["backoffice_tally"]),
        "tally_pdd": fd.tally_pdd(tables["order_tally"]),
        "tally_rs": fd.tally_rs(tables["request_tally"]),
        "mail_volume": fd.mail_volume(tables["mail_messages"], tables["archived_mails"]),
        "csat_scores": fd.csat_scores(tables["csat_surveys"]),
        "evaluation_scores": fd.evaluation_scores(tables["evaluations"]),
        "closed_case_counts": fd.closed_case_counts(tables["closed_cases"]),
        "call_metrics": fd.call_metrics(tables["call_grid"]),
    }
    return report_from_feeds(feeds, roster, small_roster=small)


def agent_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    return agent_daily_report(tables)


# --------------------------------------------------------------------------- canonical form

def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Logins on more than one roster snapshot row, with their row count."""
    return (roster.where(F.col("login").isNotNull()).groupBy("login").agg(F.count(F.lit(1)).alias("n_rows"))
            .where("n_rows > 1"))


def unique_roster(roster: DataFrame) -> DataFrame:
    """Roster snapshot rows whose login occurs exactly once."""
    counted = roster.where(F.col("login").isNotNull()).groupBy("login").agg(
        F.count(F.lit(1)).alias("_n"), F.first("name").alias("name"), F.first("team").alias("team"))
    return counted.where("_n = 1").select("team", "login", "name")


def repeated_call_rows(calls: DataFrame) -> DataFrame:
    """Call feed rows whose (date, agent) occurs more than once; their means cannot be added."""
    w = Window.partitionBy("date", "agent")
    return calls.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n > 1").drop("_n")


def unique_calls(calls: DataFrame) -> DataFrame:
    per_key = calls.groupBy("date", "agent").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in fd.FEED_COLUMNS["call_metrics"]])
    return per_key.where("_n = 1").drop("_n")


_SOURCE_SCHEMA = [
    ("_src", "string"), ("source_file", "string"), ("date", "date"), ("agent", "string"),
    ("hours_fr", "double"), ("hours_befr", "double"), ("hours_other", "double"),
    ("_flag", "boolean"), ("_flag2", "boolean"), ("_num", "double"), ("_num2", "double"), ("_text", "string"),
]


def _prepared(df: DataFrame, src: str, **cols: Column) -> DataFrame:
    """A source's rows in the common long layout used by the one-pass aggregation."""
    out = []
    for name, dtype in _SOURCE_SCHEMA:
        if name == "_src":
            out.append(F.lit(src).alias(name))
        elif name == "source_file":
            out.append(F.col("source_file"))
        elif name in cols:
            out.append(cols[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def canonical_source_rows(tables: dict[str, DataFrame], roster_names: DataFrame,
                          small_roster: bool | None = None) -> DataFrame:
    """All activity rows of all sources, keyed by (date, normalized login), in one layout."""
    t = tables
    h = [F.col(c) for c in fd.HOURS]
    undated = F.col("work_date").isNull() | (F.col("work_date") == "0")
    hours_rows = t["timesheet"].where(~(undated & ~any_active(*h)))
    total = row_total(*h)
    hours_rows = hours_rows.select(
        "source_file", text_date("work_date").alias("date"), norm_key("pseudo").alias("_name"),
        *[F.when(total > 0, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c) for c in fd.HOURS])
    hours_rows = hours_rows.join(bounded_broadcast(roster_names, small=small_roster), "_name", "inner")
    parts = [
        _prepared(hours_rows, "hours", date=F.col("date"), agent=F.col("agent"),
                  hours_fr=F.col("hours_fr"), hours_befr=F.col("hours_befr"), hours_other=F.col("hours_other")),
        _prepared(t["voucher_requests"].where(F.col("created_at").isNotNull()), "ba",
                  date=to_day("created_at"), agent=norm_key("created_by"), _flag=F.col("reason").isNotNull()),
        _prepared(t["backoffice_tally"].where(any_active(*fd.BO_COUNTS)), "bo",
                  date=to_day("work_date"), agent=norm_key("agent"), _num=F.col("total")),
        _prepared(t["order_tally"].where(F.col("tally_ts").isNotNull()), "pdd",
                  date=to_day("tally_ts"), agent=norm_key("agent"), _flag=is_present("order_no")),
        _prepared(t["request_tally"].where(F.col("processed_at").isNotNull()), "rs",
                  date=to_day("processed_at"), agent=norm_key("agent"), _flag=is_present("request_no")),
        _prepared(t["mail_messages"].where(F.col("message_ts").isNotNull()), "mail",
                  date=to_day("message_ts"), agent=norm_key("created_by"), _text=F.col("mailbox"),
                  _flag=F.col("request_no").isNotNull()),
        _prepared(t["archived_mails"].where(F.col("closed_at").isNotNull()), "archive",
                  date=to_day("closed_at"), agent=norm_key("owner"), _flag=F.col("status").isNotNull()),
        _prepared(t["csat_surveys"].where(F.col("survey_date").isNotNull()), "csat",
                  date=to_day("survey_date"), agent=norm_key("owner_last_name"),
                  _text=repair_mojibake("origin"), _num=F.col("courtesy"), _num2=F.col("resolution")),
        _prepared(t["evaluations"].where(F.col("eval_date").isNotNull()), "eval",
                  date=to_day("eval_date"), agent=norm_key("agent"), _text=strip_text("call_type"),
                  _flag=F.col("eval_code").isNotNull(), _num=F.col("mark")),
        _prepared(t["closed_cases"].where(F.col("closed_at").isNotNull()), "cases",
                  date=to_day("closed_at"), agent=norm_key("owner"), _text=strip_text("status")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    # Channels and evaluation types outside the report never form a key on their own.
    src, text = F.col("_src"), F.col("_text")
    relevant = ~(((src == "csat") & ~text.isin(fd.PHONE_CHANNEL, fd.MAIL_CHANNEL))
                 | ((src == "eval") & ~text.isin(fd.MAIL_EVAL_TYPE, fd.CALL_EVAL_TYPE))
                 | ((src == "mail") & ~text.isin("BEFR", "FR")))
    return rows.where(F.col("agent").isNotNull() & relevant)


def canonical_partials(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive per-key partial aggregates of the prepared rows.

    Every column is a count or a sum, so partials of disjoint row sets (for
    instance one per source file) merge by summing; :func:`canonical_finalize`
    turns merged partials into the report metrics.
    """
    src, text, flag, num, num2 = (F.col(c) for c in ("_src", "_text", "_flag", "_num", "_num2"))
    is_ = lambda s: src == s
    when_ = lambda cond, v: F.when(cond, v)
    phone = is_("csat") & (text == fd.PHONE_CHANNEL)
    mail = is_("csat") & (text == fd.MAIL_CHANNEL)
    mail_eval = is_("eval") & (text == fd.MAIL_EVAL_TYPE)
    call_eval = is_("eval") & (text == fd.CALL_EVAL_TYPE)
    aggs = []
    for c in fd.HOURS:
        aggs += [F.sum(when_(is_("hours"), F.col(c))).alias(f"p_{c}_s"),
                 F.count(when_(is_("hours"), F.col(c))).alias(f"p_{c}_n")]
    aggs += [
        F.count_if(is_("ba")).alias("p_ba_rows"), F.count_if(is_("ba") & flag).alias("p_ba"),
        F.sum(when_(is_("bo"), num)).alias("p_bo_s"), F.count(when_(is_("bo"), num)).alias("p_bo_n"),
        F.count_if(is_("pdd")).alias("p_pdd_rows"), F.count_if(is_("pdd") & flag).alias("p_pdd"),
        F.count_if(is_("rs")).alias("p_rs_rows"), F.count_if(is_("rs") & flag).alias("p_rs"),
        F.count_if(src.isin("mail", "archive")).alias("p_mail_rows"),
        F.count_if(is_("mail") & (text == "BEFR") & flag).alias("p_befr"),
        F.count_if(is_("mail") & (text == "FR") & flag).alias("p_fr"),
        F.count_if(is_("archive") & flag).alias("p_archived"),
        F.count_if(phone).alias("p_phone_rows"), F.sum(when_(phone, num)).alias("p_phone_c"),
        F.sum(when_(phone, num2)).alias("p_phone_r"),
        F.count_if(mail).alias("p_mail_csat_rows"), F.sum(when_(mail, num)).alias("p_mail_c"),
        F.sum(when_(mail, num2)).alias("p_mail_r"),
        F.count_if(mail_eval).alias("p_mail_eval_rows"), F.count_if(mail_eval & flag).alias("p_mail_evals"),
        F.sum(when_(mail_eval, num)).alias("p_mail_marks"),
        F.count_if(call_eval).alias("p_call_eval_rows"), F.count_if(call_eval & flag).alias("p_call_evals"),
        F.sum(when_(call_eval, num)).alias("p_call_marks"),
        F.count_if(is_("cases")).alias("p_cases_rows"),
        *[F.count_if(is_("cases") & (text == s)).alias(f"p_{name}") for name, s in fd.CASE_STATUSES.items()],
    ]
    return rows.groupBy(*extra_keys, "date", "agent").agg(*aggs)


PARTIAL_COLUMNS = (
    *[f"p_{c}_{k}" for c in fd.HOURS for k in ("s", "n")],
    "p_ba_rows", "p_ba", "p_bo_s", "p_bo_n", "p_pdd_rows", "p_pdd", "p_rs_rows", "p_rs",
    "p_mail_rows", "p_befr", "p_fr", "p_archived", "p_phone_rows", "p_phone_c", "p_phone_r",
    "p_mail_csat_rows", "p_mail_c", "p_mail_r", "p_mail_eval_rows", "p_mail_evals", "p_mail_marks",
    "p_call_eval_rows", "p_call_evals", "p_call_marks", "p_cases_rows",
    *[f"p_{name}" for name in fd.CASE_STATUSES],
)


def canonical_finalize(partials: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge partials per (date, agent), and ``extra_keys`` if given, and apply each feed's null and zero rules."""
    merged = partials.groupBy(*extra_keys, "date", "agent").agg(*[F.sum(c).alias(c) for c in PARTIAL_COLUMNS])
    c = F.col
    present = lambda rows, value: F.when(c(rows) > 0, value)
    zero = F.lit(0.0)
    return merged.select(
        *extra_keys, "date", "agent",
        *[F.when(c(f"p_{h}_n") > 0, c(f"p_{h}_s")).alias(h) for h in fd.HOURS],
        present("p_ba_rows", c("p_ba")).alias("tally_ba"),
        F.when(c("p_bo_n") > 0, c("p_bo_s")).alias("tally_bo"),
        present("p_pdd_rows", c("p_pdd")).alias("tally_pdd"),
        present("p_rs_rows", c("p_rs")).alias("tally_rs"),
        present("p_mail_rows", c("p_befr")).alias("mails_befr"),
        present("p_mail_rows", c("p_fr")).alias("mails_fr"),
        present("p_mail_rows", c("p_archived")).alias("mails_archived"),
        present("p_phone_rows", F.coalesce(c("p_phone_c"), zero)).alias("courtesy_phone"),
        present("p_phone_rows", F.coalesce(c("p_phone_r"), zero)).alias("resolution_phone"),
        present("p_mail_csat_rows", F.coalesce(c("p_mail_c"), zero)).alias("courtesy_mail"),
        present("p_mail_csat_rows", F.coalesce(c("p_mail_r"), zero)).alias("resolution_mail"),
        present("p_mail_eval_rows", c("p_mail_evals")).alias("evals_mail"),
        present("p_mail_eval_rows", F.coalesce(c("p_mail_marks"), zero)).alias("marks_mail"),
        present("p_call_eval_rows", c("p_call_evals")).alias("evals_call"),
        present("p_call_eval_rows", F.coalesce(c("p_call_marks"), zero)).alias("marks_call"),
        *[present("p_cases_rows", c(f"p_{name}")).alias(name) for name in fd.CASE_STATUSES],
        present("p_cases_rows", c("p_cases_rows")).alias("cases_total"),
    )


def canonical_metrics(rows: DataFrame) -> DataFrame:
    """One row per (date, agent) and every non-call metric of the canonical report."""
    return canonical_finalize(canonical_partials(rows))


def unique_call_metrics(call_grid: DataFrame, logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Call feed rows of rostered logins: (keys with exactly one row, rows of repeated keys)."""
    calls = restrict_to_logins(fd.call_metrics(call_grid), logins)
    return unique_calls(calls), repeated_call_rows(calls)


def assemble_canonical(metrics: DataFrame, unique_calls: DataFrame, roster: DataFrame,
                       keep_login: bool = False, small_roster: bool | None = None) -> DataFrame:
    """Join the per-key metrics with the unique call rows and translate logins through the roster."""
    report_keys = ["date", "agent"]
    joined = metrics.join(unique_calls, [metrics[k].eqNullSafe(unique_calls[k]) for k in report_keys], "full")
    combined = joined.select(*[F.coalesce(metrics[k], unique_calls[k]).alias(k) for k in report_keys],
                             *[metrics[c] for c in metrics.columns if c not in report_keys],
                             *[unique_calls[c] for c in fd.FEED_COLUMNS["call_metrics"]])
    if keep_login:
        combined = combined.withColumn("login", F.col("agent"))
    named = enrich_with_roster(combined, roster, small=small_roster)
    return named.select(*REPORT_COLUMNS, *(["login"] if keep_login else []))


def canonical_report_parts(tables: dict[str, DataFrame], keep_login: bool = False,
                           sort: bool = True) -> dict[str, DataFrame]:
    """The canonical report and its two side tables of rejected rows.

    ``keep_login`` adds the roster login beside the attendance name; ``sort``
    orders the report by name and date (a global sort, so leave it off when
    the report is aggregated further).
    """
    roster = fd.roster_snapshot(tables["roster"])
    small = fits_broadcast(roster)
    good_roster = unique_roster(roster)
    logins = bounded_broadcast(good_roster.select("login"), small=small)
    rows = restrict_to_logins(canonical_source_rows(tables, roster_names(roster), small_roster=small), logins)
    unique_calls, repeated_calls = unique_call_metrics(tables["call_grid"], logins)
    report = assemble_canonical(canonical_metrics(rows), unique_calls, good_roster, keep_login=keep_login,
                                small_roster=small)
    if sort:
        report = sort_report(report)
    return {
        "report": report,
        "rejected_roster": roster.join(roster_conflicts(roster).select("login"), "login", "left_semi"),
        "rejected_calls": repeated_calls,
    }


def roster_names(roster: DataFrame) -> DataFrame:
    """Distinct (attendance name, login) pairs used to key hours-sheet rows by login."""
    return roster.where(F.col("name").isNotNull()).select(
        F.col("name").alias("_name"), F.col("login").alias("agent")).distinct()


def agent_daily_report_canonical(tables: dict[str, DataFrame]) -> DataFrame:
    return canonical_report_parts(tables)["report"]


def agent_daily_report_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    return agent_daily_report_canonical(tables)


def rostered_mail_volume(mail: DataFrame, roster: DataFrame) -> DataFrame:
    """Mail counts translated to attendance names and teams, sorted by name and date."""
    out = enrich_with_roster(mail, roster)
    return sort_report(out).select("date", "agent", *fd.FEED_COLUMNS["mail_volume"], "team")


def rostered_mail_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rostered_mail_volume(fd.mail_volume_job(spark, tables_dir), fd.roster_snapshot_job(spark, tables_dir))


# --------------------------------------------------------------------------- monthly summary

# Call blocks that hold per-day means; the monthly value weights each day by its handled calls.
MEAN_CALL_METRICS = ("mean_handling_s", "mean_talk_s")
SUMMED_METRICS: tuple[str, ...] = tuple(c for c in METRICS if c not in MEAN_CALL_METRICS)
MONTHLY_COLUMNS: tuple[str, ...] = ("month", "login", "agent", "team", "active_days") + METRICS


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Roll a canonical daily report carrying ``login`` up to one row per (month, login).

    ``month`` is the first day of the calendar month; undated report rows form
    a month of their own (null) so no activity is lost. ``active_days`` counts
    the dated report rows, which are distinct days since the canonical report
    has one row per (date, login). Counts, hours, score sums and call counts
    are summed (null when every day is null). The two per-day mean durations
    become means weighted by the day's handled calls, over the days that have
    both; null when those days handled no call. Every aggregate is additive,
    so Spark combines partial results before the shuffle on (month, login).
    """
    handled = F.col("calls_handled")
    aggs = [F.count("date").alias("active_days")]
    aggs += [F.sum(c).alias(c) for c in SUMMED_METRICS]
    for c in MEAN_CALL_METRICS:
        both = F.col(c).isNotNull() & handled.isNotNull()
        aggs += [F.sum(F.when(both, F.col(c) * handled)).alias(f"_{c}_w"),
                 F.sum(F.when(both, handled)).alias(f"_{c}_n")]
    grouped = daily.groupBy(F.trunc("date", "month").alias("month"), "login", "agent", "team").agg(*aggs)
    means = {c: F.when(F.col(f"_{c}_n") > 0, F.col(f"_{c}_w") / F.col(f"_{c}_n")).alias(c)
             for c in MEAN_CALL_METRICS}
    out = grouped.select("month", "login", "agent", "team", "active_days",
                         *[means.get(c, F.col(c)) for c in METRICS])
    return out.orderBy(F.col("login").asc_nulls_last(), F.col("month").asc_nulls_last())


def agent_monthly_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Monthly totals per rostered login, from the canonical daily report."""
    return monthly_summary(canonical_report_parts(tables, keep_login=True, sort=False)["report"])


def agent_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    return agent_monthly_summary(tables)
