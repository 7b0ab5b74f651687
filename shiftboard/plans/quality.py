"""Data-quality reports that explain why report rows look the way they do.

They point at the raw causes of surprising numbers: repeated mail tickets,
labels damaged by encoding, dates that do not parse, agents the roster does
not know, logins listed twice and keys that repeat within a feed.  Each job
reads whole tables; limits appear only where a short sample is the point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.functions import MISSING_TOKENS, norm_key, repair_mojibake, strip_text, text_date
from shiftboard.operators import profile as pr
from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.operators.reshape import block_rows, split_blocks, unpivot_days
from shiftboard.plans import feeds as fd
from shiftboard.sources.tables import RAW_TABLES, read_table, read_tables

TICKET_KEY = ("request_no", "created_by")
MAIL_COLUMNS = ("source_file", "mailbox", "message_ts", "created_by", "request_no")

# Date column checked per table, as used by the daily feeds.
DATE_COLUMNS = {
    "timesheet": "work_date", "voucher_requests": "created_at", "backoffice_tally": "work_date",
    "order_tally": "tally_ts", "request_tally": "processed_at", "mail_messages": "message_ts",
    "archived_mails": "closed_at", "closed_cases": "closed_at", "csat_surveys": "survey_date",
    "evaluations": "eval_date",
}
# Agent column per activity table, and what it is matched against on the roster.
AGENT_COLUMNS = {
    "timesheet": ("pseudo", "name"), "voucher_requests": ("created_by", "login"),
    "backoffice_tally": ("agent", "login"), "order_tally": ("agent", "login"), "request_tally": ("agent", "login"),
    "mail_messages": ("created_by", "login"), "archived_mails": ("owner", "login"), "closed_cases": ("owner", "login"),
    "csat_surveys": ("owner_last_name", "login"), "evaluations": ("agent", "login"),
}


def _null_safe_semi(rows: DataFrame, keys: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    cond = [rows[c].eqNullSafe(keys[c]) for c in cols]
    return rows.join(keys, cond, "left_semi")


# --------------------------------------------------------------------------- repeated mail tickets

def mail_duplicate_ticket_count(mail: DataFrame) -> DataFrame:
    """Rows per mailbox repeating an earlier (ticket, creator) pair, compared as stored."""
    groups = mail.groupBy("mailbox", *TICKET_KEY).agg(F.count(F.lit(1)).alias("_k"))
    return groups.groupBy("mailbox").agg(F.sum(F.col("_k") - 1).cast("bigint").alias("duplicate_rows"))


def mail_duplicate_tickets(mail: DataFrame) -> DataFrame:
    """Every mail row whose (mailbox, ticket, creator) occurs more than once.

    Repeated keys are found by a counting aggregation (a ticket with very
    many messages is one row after map-side combining) and rows are kept by a
    semi-join, so no group of rows is ever gathered in one place.
    """
    key = ("mailbox",) + TICKET_KEY
    repeated = mail.groupBy(*key).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").drop("_k")
    return _null_safe_semi(mail, repeated, key).select(*MAIL_COLUMNS)


def duplicate_ticket_sample(mail: DataFrame, mailbox: str = "FR", k: int = 20) -> DataFrame:
    """The ``k`` repeated-ticket rows of one mailbox with the lowest ticket numbers, ranked."""
    box = mail.where(F.col("mailbox") == mailbox)
    repeated = box.groupBy(*TICKET_KEY).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").drop("_k")
    order = [F.col(c).asc_nulls_last() for c in ("request_no", "created_by", "message_ts", "source_file")]
    top = _null_safe_semi(box, repeated, TICKET_KEY).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *MAIL_COLUMNS)


# --------------------------------------------------------------------------- hours sheet samples

def head_rows(df: DataFrame, n: int = 5, order=("source_file", "row_no")) -> DataFrame:
    """First ``n`` rows in file order."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, n: int = 12, order=("source_file", "row_no")) -> DataFrame:
    """Last ``n`` rows in file order, listed in file order."""
    last = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.orderBy(*order)


# --------------------------------------------------------------------------- encoding

def csat_origin_repair(csat: DataFrame, strict: bool = False) -> DataFrame:
    """Survey channel labels with UTF-8-read-as-Latin-1 damage undone; correct text unchanged."""
    return csat.select("response_id", repair_mojibake("origin", strict=strict).alias("origin"))


def mojibake_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored text values that are UTF-8 mis-read as Latin-1, with their repair and row count."""
    values = pr.long_values(tables, ("string",), lambda c, t: c, "string")
    # Only text with a character in U+0080..U+00FF can change under repair.
    candidates = values.where(F.col("value").rlike(r"[\x{80}-\x{FF}]"))
    counted = candidates.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    repaired = counted.withColumn("repaired", repair_mojibake("value"))
    return repaired.where(F.col("repaired") != F.col("value")).select(
        "table_name", "column_name", "value", "repaired", "n_rows")


def null_token_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Text cells holding a missing-value token ('', 'N/A', 'null', ...) per table and column."""
    values = pr.long_values(tables, ("string",), lambda c, t: c, "string")
    tokens = values.where(F.col("value").isin(*MISSING_TOKENS))
    return tokens.groupBy("table_name", "column_name", F.col("value").alias("token")).agg(
        F.count(F.lit(1)).alias("n_rows"))


# --------------------------------------------------------------------------- dates and agents

def unparsed_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table whose date is missing or unparseable, so they vanish from daily counts."""
    frames = []
    for t, column in DATE_COLUMNS.items():
        df = tables[t]
        day = text_date(column) if t == "timesheet" else F.col(column)
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(day.isNull()).alias("null_dates"))
                      .select(F.lit(t).alias("table_name"), F.lit(column).alias("column_name"),
                              "n_rows", "null_dates"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def unmatched_feed_agents(tables: dict[str, DataFrame]) -> DataFrame:
    """Normalized agents of each activity table that no roster login (or name) matches."""
    roster = tables["roster"]
    known = bounded_broadcast(
        roster.select(F.lit("login").alias("kind"), norm_key("login").alias("agent"))
        .unionByName(roster.select(F.lit("name").alias("kind"), norm_key("attendance_name").alias("agent")))
        .where(F.col("agent").isNotNull()).distinct())
    frames = []
    for t, (column, kind) in AGENT_COLUMNS.items():
        frames.append(tables[t].select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"),
                                       norm_key(column).alias("agent")).where(F.col("agent").isNotNull()))
    counted = reduce(lambda a, b: a.unionByName(b), frames).groupBy("table_name", "kind", "agent").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counted.join(known, ["kind", "agent"], "left_anti").select("table_name", "agent", "n_rows")


def roster_key_conflicts(roster: DataFrame) -> DataFrame:
    """Logins on more than one roster row, with how many teams and names they carry."""
    snap = fd.roster_snapshot(roster).where(F.col("login").isNotNull())
    return snap.groupBy("login").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("team").alias("n_teams"),
        F.count_distinct("name").alias("n_names")).where("n_rows > 1")


def feed_key_collisions(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, date, agent) keys found on more than one row of a feed; null is a key value."""
    frames = [f.groupBy("date", "agent").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
              .select(F.lit(name).alias("feed"), "date", "agent", "n_rows") for name, f in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- call statistics sheets

def call_grid_long(grid: DataFrame) -> DataFrame:
    """Every titled block's day columns as long (row, day, value) cells, empty cells included."""
    cells = unpivot_days(block_rows(grid))
    return cells.select("source_file", "title", "row_no", F.col("position").cast("int").alias("position"),
                        "label", "date", "value")


# --------------------------------------------------------------------------- jobs

def mail_duplicate_ticket_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mail_duplicate_ticket_count(read_table(spark, tables_dir, "mail_messages"))


def mail_duplicate_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mail_duplicate_tickets(read_table(spark, tables_dir, "mail_messages"))


def duplicate_ticket_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_ticket_sample(read_table(spark, tables_dir, "mail_messages"))


def timesheet_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return head_rows(read_table(spark, tables_dir, "timesheet"), 5)


def timesheet_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tail_rows(read_table(spark, tables_dir, "timesheet"), 12)


def csat_origin_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csat_origin_repair(read_table(spark, tables_dir, "csat_surveys"))


def mojibake_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mojibake_scan(read_tables(spark, tables_dir, RAW_TABLES))


def null_token_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = tuple(t for t in RAW_TABLES if t != "call_grid")
    return null_token_cells(read_tables(spark, tables_dir, names))


def unparsed_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsed_dates(read_tables(spark, tables_dir, tuple(DATE_COLUMNS)))


def unmatched_feed_agents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_feed_agents(read_tables(spark, tables_dir, ("roster",) + tuple(AGENT_COLUMNS)))


def roster_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_key_conflicts(read_table(spark, tables_dir, "roster"))


def feed_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, RAW_TABLES)
    roster = fd.roster_snapshot(t["roster"])
    feeds = {
        "production_hours": fd.production_hours(t["timesheet"], roster),
        "tally_ba": fd.tally_ba(t["voucher_requests"]),
        "tally_bo": fd.tally_bo(t["backoffice_tally"]),
        "tally_pdd": fd.tally_pdd(t["order_tally"]),
        "tally_rs": fd.tally_rs(t["request_tally"]),
        "mail_volume": fd.mail_volume(t["mail_messages"], t["archived_mails"]),
        "csat_scores": fd.csat_scores(t["csat_surveys"]),
        "evaluation_scores": fd.evaluation_scores(t["evaluations"]),
        "closed_case_counts": fd.closed_case_counts(t["closed_cases"]),
        "call_metrics": fd.call_metrics(t["call_grid"]),
    }
    return feed_key_collisions(feeds)


def call_grid_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = split_blocks(read_table(spark, tables_dir, "call_grid"))
    return blocks.select("source_file", F.col("block_no").cast("int").alias("block_no"), "title", "first_row",
                         "last_row", "n_rows")


def call_grid_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_grid_long(read_table(spark, tables_dir, "call_grid"))


def late_export_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and export file, rows dated in an earlier month than the file, in a later one, or undated.

    Exports are monthly files named ``.../YYYY-MM/<workbook>``; rows of an
    earlier month arriving in a later file are late re-exports that change
    past days, and rows dated after the file's month are usually mistyped
    years.  Files whose path carries no month count every dated row as neither.
    """
    frames = []
    for t, column in DATE_COLUMNS.items():
        df = tables[t]
        day = text_date(column) if t == "timesheet" else F.col(column).cast("date")
        file_month = F.try_to_timestamp(F.concat(F.regexp_extract("source_file", r"/([0-9]{4}-[0-9]{2})/", 1), F.lit("-01")),
                                        F.lit("yyyy-MM-dd")).cast("date")
        file_month = F.when(F.col("source_file").rlike(r"/[0-9]{4}-[0-9]{2}/"), file_month)
        row_month = F.trunc(day, "month")
        frames.append(df.select(F.lit(t).alias("table_name"), "source_file", row_month.alias("_m"),
                                file_month.alias("_f"))
                      .groupBy("table_name", "source_file").agg(
                          F.count(F.lit(1)).alias("n_rows"),
                          F.count_if(F.col("_m") < F.col("_f")).alias("late_rows"),
                          F.count_if(F.col("_m") > F.col("_f")).alias("ahead_rows"),
                          F.count_if(F.col("_m").isNull()).alias("undated_rows")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def late_export_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_export_rows(read_tables(spark, tables_dir, tuple(DATE_COLUMNS)))
