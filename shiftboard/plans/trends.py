"""Month-by-month and per-ticket views: changes in the exports, team output, ticket handovers, lost totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.functions import norm_key
from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.plans import feeds as fd
from shiftboard.plans import report as rp
from shiftboard.sources.tables import read_table, read_tables

EXPORT_TABLES = ("timesheet", "voucher_requests", "backoffice_tally", "order_tally", "request_tally", "mail_messages",
                 "archived_mails", "closed_cases", "csat_surveys", "evaluations")
OUTPUT_METRICS = ("tally_ba", "tally_bo", "tally_pdd", "tally_rs", "mails_befr", "mails_fr", "mails_archived", "cases_closed",
                  "cases_awaiting", "cases_duplicate", "cases_spam", "cases_total", "calls_handled", "calls_outbound")
ADDITIVE_METRICS = tuple(m for m in rp.METRICS if m not in ("mean_handling_s", "mean_talk_s"))


# --------------------------------------------------------------------------- export drift

def monthly_export_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """How far each text or decimal column's values moved since the month before.

    ``drift`` is the total variation distance between the two months' value
    shares (0: same mix, 1: nothing in common), with null as one value;
    ``new_share`` is the share of rows with a value the month before lacks.  A
    relabelled status or a changed number format shows up here before it
    empties a metric.  The month is the third part of ``source_file``; rows
    without one are ignored, and a table's first month has null for both.
    """
    months, cells = [], []
    for name, table in tables.items():
        dated = table.withColumn("_month", F.get(F.split("source_file", "/"), 2)).where("_month IS NOT NULL")
        months.append(dated.groupBy(F.lit(name).alias("table_name"), F.col("_month").alias("month")).agg(F.count("*").alias("n_rows")))
        # Adding zero turns a negative zero into the zero it equals.
        values = [(c, F.col(f"`{c}`") + F.lit(0.0) if t == "double" else F.col(f"`{c}`"))
                  for c, t in table.dtypes if t in ("string", "double") and c != "source_file"]
        cell = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")) for c, v in values]))
        cells.append(dated.select(F.lit(name).alias("table_name"), F.col("_month").alias("month"), cell.alias("_cell"))
                     .select("table_name", "month", "_cell.*"))
    in_order = Window.partitionBy("table_name").orderBy("month")
    calendar = bounded_broadcast(reduce(DataFrame.union, months)
                                 .withColumn("next", F.lead("month").over(in_order))
                                 .withColumn("first", F.lag("month").over(in_order).isNull()))
    counts = reduce(DataFrame.union, cells).groupBy("table_name", "column_name", "month", "value").agg(F.count("*").alias("n"))
    share = F.col("n") / F.col("n_rows")
    none = F.lit(0.0)
    # Each value counts in its own month and as the past of the month after.
    sides = F.explode(F.array(F.struct(F.col("month"), share.alias("now"), none.alias("before")),
                              F.struct(F.col("next").alias("month"), none.alias("now"), share.alias("before"))))
    shares = (counts.join(calendar, ["table_name", "month"]).select("table_name", "column_name", "value", sides.alias("_side"))
              .select("table_name", "column_name", "value", "_side.*").where("month IS NOT NULL")
              .groupBy("table_name", "column_name", "month", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    moved = shares.groupBy("table_name", "column_name", "month").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0.0)).alias("missing_share"),
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("drift"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("before") == 0), F.col("now")).otherwise(0.0)).alias("new_share"))
    later = ~F.col("first")
    return moved.join(calendar, ["table_name", "month"]).select(
        "table_name", "column_name", "month", "n_rows", "missing_share",
        F.when(later, F.col("drift")).alias("drift"), F.when(later, F.col("new_share")).alias("new_share"))


def monthly_export_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_export_drift(read_tables(spark, tables_dir, EXPORT_TABLES))


# --------------------------------------------------------------------------- teams

def team_productivity(report: DataFrame) -> DataFrame:
    """Work finished per hour by month and team, and its ratio to that of all teams together.

    ``report`` is the canonical daily report.  Undated rows form a month of
    their own and rows without a team a team of their own.
    """
    zero = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    sums = report.groupBy(F.trunc("date", "month").alias("month"), "team").agg(
        F.sum(reduce(lambda a, b: a + b, map(zero, fd.HOURS))).alias("hours"), *[F.sum(zero(m)).alias(m) for m in OUTPUT_METRICS])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("total")) for m in OUTPUT_METRICS]))
    rows = sums.select("month", "team", "hours", each.alias("_m")).select("month", "team", "_m.metric", "hours", "_m.total")
    # One row per team by now, so the window holds only a month's teams.
    month = Window.partitionBy("month", "metric")
    rate = lambda total, hours: F.when(hours > 0, total / hours)
    rows = (rows.withColumn("per_hour", rate(F.col("total"), F.col("hours")))
            .withColumn("_all", rate(F.sum("total").over(month), F.sum("hours").over(month))))
    return rows.select("month", "team", "metric", "hours", "total", "per_hour",
                       F.when(F.col("_all") != 0, F.col("per_hour") / F.col("_all")).alias("vs_all"))


def team_productivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_productivity(rp.agent_daily_report_canonical_job(spark, tables_dir))


# --------------------------------------------------------------------------- tickets

def ticket_handovers(mail_messages: DataFrame) -> DataFrame:
    """Messages, agents, handovers and time span of every mail ticket.

    A handover is a message by another agent than the one before, in order of
    time and then login; messages without a time or an agent take no part in
    it.  Handovers are counted within each day of a ticket first and then
    between its days, so a ticket that never closes is spread over many tasks.
    """
    messages = (mail_messages.where("request_no IS NOT NULL")
                .groupBy("request_no", F.col("message_ts").alias("at"), norm_key("created_by").alias("agent")).agg(F.count("*").alias("n")))
    messages = messages.withColumn("day", F.to_date("at")).withColumn("placed", F.col("at").isNotNull() & F.col("agent").isNotNull())
    within = Window.partitionBy("request_no", "day", "placed").orderBy("at", "agent")
    changed = lambda now, before: F.when(F.col("placed") & (now != before), 1).otherwise(0)
    days = (messages.withColumn("turn", changed(F.col("agent"), F.lag("agent").over(within)))
            .groupBy("request_no", "day", "placed").agg(
                F.sum("n").alias("n"), F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.sum("turn").alias("turns"),
                F.min(F.struct("at", "agent"))["agent"].alias("opens"), F.max(F.struct("at", "agent"))["agent"].alias("closes")))
    between = Window.partitionBy("request_no", "placed").orderBy("day")
    tickets = (days.withColumn("turns", F.col("turns") + changed(F.col("opens"), F.lag("closes").over(between)))
               .groupBy("request_no").agg(F.sum("n").alias("n_messages"), F.sum("turns").alias("n_handovers"),
                                          F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    agents = (messages.where("agent IS NOT NULL").select("request_no", "agent").distinct()
              .groupBy("request_no").agg(F.count("*").alias("n_agents")))
    return tickets.join(agents, "request_no", "left").select(
        "request_no", "n_messages", F.coalesce("n_agents", F.lit(0).cast("bigint")).alias("n_agents"), "n_handovers", "first_at", "last_at")


def ticket_handovers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_handovers(read_table(spark, tables_dir, "mail_messages"))


# --------------------------------------------------------------------------- reconciliation

# Export rows for each task that adds up the feeds' rows per key; about 100 MB of totals.
ROWS_PER_TASK = 500_000


def _counted_rows(tables: dict[str, DataFrame], roster: DataFrame) -> list[DataFrame]:
    """The (date, agent) rows that the report lines up; every combination of one row of each is a report row."""
    return [
        fd.production_hours(tables["timesheet"], roster), fd.tally_ba(tables["voucher_requests"]), fd.tally_bo(tables["backoffice_tally"]),
        fd.tally_pdd(tables["order_tally"]), fd.tally_rs(tables["request_tally"]), *fd.mail_counts(tables["mail_messages"], tables["archived_mails"]),
        fd.csat_scores(tables["csat_surveys"]), fd.evaluation_scores(tables["evaluations"]), fd.closed_case_counts(tables["closed_cases"]),
        fd.call_metrics(tables["call_grid"]).select("date", "agent", "calls_handled", "calls_outbound")]


def _by_metric(one_row: DataFrame, metrics: tuple[str, ...], totals: tuple[str, ...]) -> DataFrame:
    """Turn one row with columns ``<metric>.<total>`` into one row per metric; missing totals are 0."""
    each = F.array(*[F.struct(F.lit(m).alias("metric"), *[F.coalesce(F.col(f"`{m}.{t}`"), F.lit(0.0)).alias(t) for t in totals]) for m in metrics])
    return one_row.select(F.explode(each).alias("_m")).select("_m.*")


def report_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Each additive report metric next to its sources.

    ``source_total`` is the metric over its whole feed, ``kept_total`` over
    the rows of rostered agents, each once, and ``report_total`` over the daily report.
    The first two differ by what is lost with agents the roster doesn't know;
    ``inflation`` shows how often repeated keys count the rest again.

    The report itself isn't built.  A feed row appears in it once for every
    combination of the other feeds' rows with its key and of roster entries with
    its login, so a key's share of a total follows from row counts and sums.
    """
    roster = fd.roster_snapshot(tables["roster"])
    feeds = _counted_rows(tables, roster)
    metrics = {m: k for k, feed in enumerate(feeds) for m in feed.columns if m not in ("date", "agent")}
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [feed.withColumn("_feed", F.lit(k)) for k, feed in enumerate(feeds)])
    # A key has few rows, so nothing is gained by combining them before they are dealt to tasks; as
    # many tasks as the tables' rows ask for keep the totals held by each at the same size.
    spark = rows.sparkSession
    most_rows = reduce(DataFrame.unionAll, [t.select(F.lit(1)) for t in tables.values()]).count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + most_rows // ROWS_PER_TASK)
    keys = rows.repartition(tasks, "date", "agent").groupBy("date", "agent").agg(*[F.count_if(F.col("_feed") == k).alias(f"_rows{k}") for k in range(len(feeds))],
                                             *[F.sum(F.col(m).cast("double")).alias(m) for m in metrics])
    entries = roster.where("login IS NOT NULL").groupBy("login").agg(F.count("*").alias("_entries"))
    times = [F.greatest(F.col(f"_rows{k}"), F.lit(1)).cast("double") for k in range(len(feeds))]
    keys = keys.join(bounded_broadcast(entries), F.col("agent") == F.col("login"), "left").withColumn("_combined", reduce(lambda a, b: a * b, times) * F.col("_entries"))
    reported = keys.agg(*[total for m, k in metrics.items() for total in (
        F.sum(m).alias(f"{m}.source_total"), F.sum(F.when(F.col("_entries") > 0, F.col(m))).alias(f"{m}.kept_total"),
        F.sum(F.col(m) * F.col("_combined") / times[k]).alias(f"{m}.report_total"))])
    # The hours feed holds rostered names only, so what it loses shows in the sheets themselves.
    names = roster.where("login IS NOT NULL AND name IS NOT NULL").select("name").distinct()
    sheets = tables["timesheet"].groupBy(norm_key("pseudo").alias("_name")).agg(*[F.sum(h).alias(h) for h in fd.HOURS])
    sheets = sheets.join(bounded_broadcast(names), F.col("_name") == F.col("name"), "left").agg(*[total for h in fd.HOURS for total in (
        F.sum(h).alias(f"{h}.sheet_total"), F.sum(F.when(F.col("name").isNotNull(), F.col(h))).alias(f"{h}.sheet_kept"))])
    totals = _by_metric(reported, tuple(metrics), ("source_total", "kept_total", "report_total")).join(
        _by_metric(sheets, fd.HOURS, ("sheet_total", "sheet_kept")), "metric", "left")
    kept = F.coalesce("sheet_kept", "kept_total")
    return totals.select("metric", F.coalesce("sheet_total", "source_total").alias("source_total"), kept.alias("kept_total"), "report_total",
                         F.when(kept != 0, F.col("report_total") / kept).alias("inflation"))


def report_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, rp.REPORT_TABLES)
    fd.check_call_blocks(tables["call_grid"])
    return report_reconciliation(tables)
