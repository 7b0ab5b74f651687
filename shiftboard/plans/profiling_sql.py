"""Independent SQL statements (DuckDB) of what the profiling and data-quality jobs return.

The statements are built from the declared column types of the raw tables,
one branch per table or column, and state each result independently of the
Spark plans.  Tests compare the jobs with them.
"""

from __future__ import annotations

from itertools import combinations

from shiftboard.functions.text import MISSING_TOKENS
from shiftboard.sources.tables import RAW_TABLES, TABLE_TYPES
from shiftboard.sql_text import REPAIR_SQL, WS_SQL

NUMERIC = ("bigint", "double")
TIMES = ("timestamp_ntz", "date")


def _cols(table: str, types=None) -> list[tuple[int, str, str]]:
    return [(i, c, t) for i, (c, t) in enumerate(TABLE_TYPES[table].items(), start=1) if types is None or t in types]


def _q(name: str) -> str:
    return f'"{name}"'


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def table_shape_sql(tables=RAW_TABLES) -> str:
    return _union([f"SELECT {_lit(t)} AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
                   f"CAST({len(TABLE_TYPES[t])} AS INTEGER) AS n_columns FROM {t}" for t in tables])


def column_info_sql(tables=RAW_TABLES) -> str:
    return _union([f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST({i} AS INTEGER) AS position, "
                   f"{_lit(ty)} AS data_type, CAST(count({_q(c)}) AS BIGINT) AS non_null FROM {t}"
                   for t in tables for i, c, ty in _cols(t)])


def null_counts_sql(tables=RAW_TABLES) -> str:
    return _union([f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, "
                   f"CAST(count(*) - count({_q(c)}) AS BIGINT) AS nulls FROM {t}"
                   for t in tables for _, c, _ in _cols(t)])


def rows_with_nulls_sql() -> str:
    cond = " OR ".join(f"{_q(c)} IS NULL" for _, c, _ in _cols("timesheet"))
    return f"SELECT source_file, row_no, ({cond}) AS has_null FROM timesheet"


def duplicate_row_count_sql(tables=RAW_TABLES) -> str:
    return _union([f"SELECT {_lit(t)} AS table_name, CAST((SELECT count(*) FROM {t}) - "
                   f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows"
                   for t in tables])


def duplicate_value_counts_sql(tables=RAW_TABLES) -> str:
    return _union([f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, "
                   f"CAST(count(*) - count(DISTINCT {_q(c)}) - CASE WHEN count(*) > count({_q(c)}) THEN 1 ELSE 0 END "
                   f"AS BIGINT) AS repeats FROM {t}" for t in tables for _, c, _ in _cols(t)])


def describe_columns_sql(tables=("timesheet", "backoffice_tally", "csat_surveys", "evaluations", "call_grid")) -> str:
    parts = []
    for t in tables:
        for _, c, _ in _cols(t, NUMERIC):
            x = f"CAST({_q(c)} AS DOUBLE)"
            parts.append(
                f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST(count({x}) AS BIGINT) AS n, "
                f"avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min, quantile_cont({x}, 0.25) AS q25, "
                f"quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM {t}")
    return _union(parts)


def describe_dates_sql(tables=("voucher_requests", "backoffice_tally", "order_tally", "request_tally",
                               "mail_messages", "archived_mails", "closed_cases", "csat_surveys", "evaluations",
                               "call_grid")) -> str:
    parts = []
    for t in tables:
        for _, c, _ in _cols(t, TIMES):
            x = f"epoch(CAST({_q(c)} AS TIMESTAMP))"
            parts.append(
                f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST(count({_q(c)}) AS BIGINT) AS n, "
                f"min({x}) AS min_s, quantile_cont({x}, 0.25) AS q25_s, quantile_cont({x}, 0.5) AS q50_s, "
                f"quantile_cont({x}, 0.75) AS q75_s, max({x}) AS max_s, avg({x}) AS mean_s FROM {t}")
    return _union(parts)


def value_frequencies_sql(tables=RAW_TABLES, top: int = 10) -> str:
    parts = []
    for t in tables:
        for _, c, _ in _cols(t, ("string",)):
            parts.append(
                f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST(rk AS INTEGER) AS rank, value, n, "
                f"n / (SELECT count(*) FROM {t}) AS share FROM ("
                f"SELECT {_q(c)} AS value, CAST(count(*) AS BIGINT) AS n, "
                f"row_number() OVER (ORDER BY count(*) DESC, {_q(c)} ASC) AS rk "
                f"FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}) WHERE rk <= {top}")
    return _union(parts)


def numeric_histograms_sql(tables=("timesheet", "backoffice_tally", "csat_surveys", "evaluations"),
                           bins: int = 10) -> str:
    parts = []
    for t in tables:
        for _, c, _ in _cols(t, ("double",)):
            x = _q(c)
            parts.append(f"""SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST(b AS INTEGER) AS bin,
  CASE WHEN lo = hi THEN lo ELSE lo + (b - 1) * (hi - lo) / {bins} END AS lower,
  CASE WHEN lo = hi OR b = {bins} THEN hi ELSE lo + b * (hi - lo) / {bins} END AS upper,
  CAST((SELECT count(*) FROM {t} WHERE {x} IS NOT NULL AND
        CASE WHEN lo = hi THEN 1 ELSE least({bins}, 1 + floor({bins} * ({x} - lo) / (hi - lo))) END = b) AS BIGINT) AS n
FROM (SELECT min({x}) AS lo, max({x}) AS hi FROM {t}) r,
     generate_series(1, {bins}) g(b)
WHERE lo IS NOT NULL AND (lo <> hi OR b = 1)""")
    return _union(parts)


def _double_pairs(t: str) -> list[tuple[str, str]]:
    return list(combinations([c for _, c, _ in _cols(t, ("double",))], 2))


def pearson_correlations_sql(tables=("timesheet", "backoffice_tally", "csat_surveys", "evaluations")) -> str:
    parts = []
    for t in tables:
        for a, b in _double_pairs(t):
            parts.append(
                f"SELECT {_lit(t)} AS table_name, {_lit(a)} AS column_a, {_lit(b)} AS column_b, "
                f"CAST(count(*) AS BIGINT) AS n_pairs, CASE WHEN count(*) >= 2 AND stddev_samp({_q(a)}) > 0 "
                f"AND stddev_samp({_q(b)}) > 0 THEN covar_samp({_q(a)}, {_q(b)}) / "
                f"(stddev_samp({_q(a)}) * stddev_samp({_q(b)})) END AS pearson "
                f"FROM {t} WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL")
    return _union(parts)


def spearman_correlations_sql(tables=("timesheet", "backoffice_tally", "csat_surveys", "evaluations")) -> str:
    parts = []
    for t in tables:
        for a, b in _double_pairs(t):
            parts.append(f"""SELECT {_lit(t)} AS table_name, {_lit(a)} AS column_a, {_lit(b)} AS column_b,
  CAST(count(*) AS BIGINT) AS n_pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(ra) > 0 AND stddev_samp(rb) > 0
       THEN covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END AS spearman
FROM (SELECT rank() OVER (ORDER BY {_q(a)}) + (count(*) OVER (PARTITION BY {_q(a)}) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY {_q(b)}) + (count(*) OVER (PARTITION BY {_q(b)}) - 1) / 2.0 AS rb
      FROM {t} WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL)""")
    return _union(parts)


def cramers_v_sql(tables=RAW_TABLES, min_values: int = 2, max_values: int = 50) -> str:
    parts = []
    for t in tables:
        names = [c for _, c, _ in _cols(t, ("string",))]
        for a, b in combinations(names, 2):
            qa, qb = _q(a), _q(b)
            cand = (f"(SELECT count(DISTINCT {qa}) FROM {t}) BETWEEN {min_values} AND {max_values} AND "
                    f"(SELECT count(DISTINCT {qb}) FROM {t}) BETWEEN {min_values} AND {max_values}")
            parts.append(f"""SELECT {_lit(t)} AS table_name, {_lit(a)} AS column_a, {_lit(b)} AS column_b,
  CAST(n AS BIGINT) AS n_pairs,
  CASE WHEN least(r, c) >= 2 THEN sqrt(greatest(chi2, 0) / (n * (least(r, c) - 1))) END AS cramers_v
FROM (
  SELECT sum(o) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS c,
         sum(o * o / (rt * ct)) * sum(o) - sum(o) AS chi2
  FROM (SELECT x, y, o, sum(o) OVER (PARTITION BY x) AS rt, sum(o) OVER (PARTITION BY y) AS ct
        FROM (SELECT {qa} AS x, {qb} AS y, CAST(count(*) AS DOUBLE) AS o FROM {t}
              WHERE {qa} IS NOT NULL AND {qb} IS NOT NULL GROUP BY 1, 2))
) WHERE {cand} AND n > 0""")
    return _union(parts)


def column_profile_sql(tables=RAW_TABLES) -> str:
    parts = []
    for t in tables:
        for _, c, ty in _cols(t):
            x = _q(c)
            if ty in NUMERIC:
                moments = (f"(SELECT CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END FROM _m) AS skewness, "
                           f"(SELECT CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END FROM _m) AS kurtosis")
                zero = f"count(*) FILTER (WHERE {x} = 0)"
                zero_share = f"{zero} / count(*)"
                with_m = (f"WITH _mu AS (SELECT avg(CAST({x} AS DOUBLE)) AS mu FROM {t}), "
                          f"_m AS (SELECT avg(pow({x} - mu, 2)) AS m2, avg(pow({x} - mu, 3)) AS m3, "
                          f"avg(pow({x} - mu, 4)) AS m4 FROM {t}, _mu WHERE {x} IS NOT NULL) ")
            else:
                moments = "CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis"
                zero, zero_share, with_m = "NULL", "NULL", ""
            present = f"count({x})"
            parts.append(f"""SELECT * FROM ({with_m}SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name,
  CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - {present} AS BIGINT) AS n_missing,
  (count(*) - {present}) / count(*) AS missing_share,
  CAST(count(DISTINCT {x}) AS BIGINT) AS n_distinct,
  CASE WHEN {present} > 0 THEN count(DISTINCT {x}) / {present} END AS distinct_share,
  CAST({zero} AS BIGINT) AS n_zero, CAST({zero_share} AS DOUBLE) AS zero_share, {moments},
  count(DISTINCT {x}) <= 1 AS is_constant,
  count(DISTINCT {x}) = {present} AND {present} > 0 AS is_unique,
  (count(*) - {present}) / count(*) > 0.5 AS mostly_missing
FROM {t})""")
    return _union(parts)


# --------------------------------------------------------------------------- data quality

def mojibake_scan_sql(tables=RAW_TABLES) -> str:
    parts = []
    for t in tables:
        for _, c, _ in _cols(t, ("string",)):
            rep = REPAIR_SQL.replace("{x}", "value")
            parts.append(f"""SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, value, repaired,
  CAST(n_rows AS BIGINT) AS n_rows
FROM (SELECT value, {rep} AS repaired, n_rows
      FROM (SELECT {_q(c)} AS value, count(*) AS n_rows FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY 1))
WHERE repaired <> value""")
    return _union(parts)


def null_token_cells_sql(tables=tuple(t for t in RAW_TABLES if t != "call_grid")) -> str:
    tokens = ", ".join(_lit(x) for x in MISSING_TOKENS)
    return _union([f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, {_q(c)} AS token, "
                   f"CAST(count(*) AS BIGINT) AS n_rows FROM {t} WHERE {_q(c)} IN ({tokens}) GROUP BY {_q(c)}"
                   for t in tables for _, c, _ in _cols(t, ("string",))])


DATE_COLUMNS = {
    "timesheet": "work_date", "voucher_requests": "created_at", "backoffice_tally": "work_date",
    "order_tally": "tally_ts", "request_tally": "processed_at", "mail_messages": "message_ts",
    "archived_mails": "closed_at", "closed_cases": "closed_at", "csat_surveys": "survey_date",
    "evaluations": "eval_date",
}


def unparsed_dates_sql() -> str:
    parts = []
    for t, c in DATE_COLUMNS.items():
        if t == "timesheet":
            bad = (f"NOT coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
                   f" AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL, false)")
        else:
            bad = f"{c} IS NULL"
        parts.append(f"SELECT {_lit(t)} AS table_name, {_lit(c)} AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
                     f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS null_dates FROM {t}")
    return _union(parts)


AGENT_COLUMNS = {
    "timesheet": ("pseudo", "attendance_name"), "voucher_requests": ("created_by", "login"),
    "backoffice_tally": ("agent", "login"), "order_tally": ("agent", "login"), "request_tally": ("agent", "login"),
    "mail_messages": ("created_by", "login"), "archived_mails": ("owner", "login"), "closed_cases": ("owner", "login"),
    "csat_surveys": ("owner_last_name", "login"), "evaluations": ("agent", "login"),
}


def unmatched_feed_agents_sql() -> str:
    parts = []
    for t, (c, rc) in AGENT_COLUMNS.items():
        parts.append(f"""SELECT {_lit(t)} AS table_name, a AS agent, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT trim(lower({c}), {WS_SQL}) AS a FROM {t}) s
WHERE a IS NOT NULL AND a NOT IN (SELECT trim(lower({rc}), {WS_SQL}) FROM roster WHERE {rc} IS NOT NULL)
GROUP BY a""")
    return _union(parts)


def roster_key_conflicts_sql() -> str:
    return f"""SELECT login, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT team) AS BIGINT) AS n_teams,
  CAST(count(DISTINCT name) AS BIGINT) AS n_names
FROM (SELECT trim(lower(login), {WS_SQL}) AS login, trim(lower(team), {WS_SQL}) AS team,
             trim(lower(attendance_name), {WS_SQL}) AS name FROM roster)
WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1"""


def mail_duplicate_ticket_count_sql() -> str:
    return """SELECT mailbox, CAST(sum(k - 1) AS BIGINT) AS duplicate_rows
FROM (SELECT mailbox, request_no, created_by, count(*) AS k FROM mail_messages GROUP BY ALL) GROUP BY mailbox"""


def mail_duplicate_tickets_sql() -> str:
    return """SELECT source_file, mailbox, message_ts, created_by, request_no
FROM (SELECT *, count(*) OVER (PARTITION BY mailbox, request_no, created_by) AS k FROM mail_messages)
WHERE k > 1"""


def duplicate_ticket_sample_sql() -> str:
    return """SELECT CAST(row_number() OVER (ORDER BY request_no NULLS LAST, created_by NULLS LAST,
                                         message_ts NULLS LAST, source_file NULLS LAST) AS INTEGER) AS rank,
       source_file, mailbox, message_ts, created_by, request_no
FROM (SELECT *, count(*) OVER (PARTITION BY request_no, created_by) AS k FROM mail_messages WHERE mailbox = 'FR')
WHERE k > 1
ORDER BY request_no NULLS LAST, created_by NULLS LAST, message_ts NULLS LAST, source_file NULLS LAST
LIMIT 20"""


def timesheet_head_sql() -> str:
    return "SELECT * FROM timesheet ORDER BY source_file, row_no LIMIT 5"


def timesheet_tail_sql() -> str:
    return ("SELECT * FROM (SELECT * FROM timesheet ORDER BY source_file DESC, row_no DESC LIMIT 12) "
            "ORDER BY source_file, row_no")


def csat_origin_repair_sql() -> str:
    return f"SELECT response_id, {REPAIR_SQL.replace('{x}', 'origin')} AS origin FROM csat_surveys"


def call_grid_blocks_sql() -> str:
    return f"""WITH keyed AS (
  SELECT source_file, row_no, cells, list_bool_and(list_transform(cells, lambda x: x IS NULL)) AS blank,
         sum(CAST(list_bool_and(list_transform(cells, lambda x: x IS NULL)) AS INTEGER))
           OVER (PARTITION BY source_file ORDER BY row_no) AS block_key
  FROM call_grid
), blocks AS (
  SELECT source_file, block_key, min(row_no) AS first_row, max(row_no) AS last_row, count(*) AS n_rows,
         arg_min(cells[1], row_no) AS first_cell
  FROM keyed WHERE NOT blank GROUP BY 1, 2
)
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY first_row) AS INTEGER) AS block_no,
       trim(first_cell, {WS_SQL}) AS title, first_row, last_row, CAST(n_rows AS BIGINT) AS n_rows
FROM blocks"""


def call_grid_long_sql() -> str:
    return f"""WITH keyed AS (
  SELECT source_file, report_month, row_no, cells,
         list_bool_and(list_transform(cells, lambda x: x IS NULL)) AS blank,
         sum(CAST(list_bool_and(list_transform(cells, lambda x: x IS NULL)) AS INTEGER))
           OVER (PARTITION BY source_file ORDER BY row_no) AS block_key
  FROM call_grid
), rows_ AS (
  SELECT *, first_value(cells) OVER w AS header, first_value(row_no) OVER w AS first_row
  FROM keyed WHERE NOT blank
  WINDOW w AS (PARTITION BY source_file, block_key ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT source_file, trim(header[1], {WS_SQL}) AS title, row_no, CAST(p AS INTEGER) AS position,
       cells[1] AS label, date, cells[p] AS value
FROM (SELECT *, CASE WHEN regexp_full_match(header[p], '[0-9]+')
                     THEN try(make_date(year(report_month), month(report_month), TRY_CAST(header[p] AS INTEGER)))
                END AS date
      FROM (SELECT *, unnest(range(1, len(header) + 1)) AS p FROM rows_ WHERE header[1] IS NOT NULL
                                                                     AND row_no <> first_row))
WHERE date IS NOT NULL"""


def late_export_rows_sql() -> str:
    parts = []
    for t, c in DATE_COLUMNS.items():
        if t == "timesheet":
            day = (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
                   f" THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")
        else:
            day = f"CAST({c} AS DATE)"
        fm = ("CASE WHEN regexp_matches(source_file, '/[0-9]{4}-[0-9]{2}/') THEN "
              "CAST(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2})/', 1) || '-01' AS DATE) END")
        parts.append(f"""SELECT {_lit(t)} AS table_name, source_file, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE m < f) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE m > f) AS BIGINT) AS ahead_rows,
  CAST(count(*) FILTER (WHERE m IS NULL) AS BIGINT) AS undated_rows
FROM (SELECT source_file, date_trunc('month', {day}) AS m, {fm} AS f FROM {t}) GROUP BY source_file""")
    return _union(parts)


# The statements, one constant per report.
TABLE_SHAPE_SQL = table_shape_sql()
COLUMN_INFO_SQL = column_info_sql()
NULL_COUNTS_SQL = null_counts_sql()
ROWS_WITH_NULLS_SQL = rows_with_nulls_sql()
DUPLICATE_ROW_COUNT_SQL = duplicate_row_count_sql()
DUPLICATE_VALUE_COUNTS_SQL = duplicate_value_counts_sql()
DESCRIBE_COLUMNS_SQL = describe_columns_sql()
DESCRIBE_DATES_SQL = describe_dates_sql()
VALUE_FREQUENCIES_SQL = value_frequencies_sql()
NUMERIC_HISTOGRAMS_SQL = numeric_histograms_sql()
PEARSON_CORRELATIONS_SQL = pearson_correlations_sql()
SPEARMAN_CORRELATIONS_SQL = spearman_correlations_sql()
CRAMERS_V_SQL = cramers_v_sql()
COLUMN_PROFILE_SQL = column_profile_sql()
MOJIBAKE_SCAN_SQL = mojibake_scan_sql()
NULL_TOKEN_CELLS_SQL = null_token_cells_sql()
UNPARSED_DATES_SQL = unparsed_dates_sql()
UNMATCHED_FEED_AGENTS_SQL = unmatched_feed_agents_sql()
ROSTER_KEY_CONFLICTS_SQL = roster_key_conflicts_sql()
MAIL_DUPLICATE_TICKET_COUNT_SQL = mail_duplicate_ticket_count_sql()
MAIL_DUPLICATE_TICKETS_SQL = mail_duplicate_tickets_sql()
DUPLICATE_TICKET_SAMPLE_SQL = duplicate_ticket_sample_sql()
TIMESHEET_HEAD_SQL = timesheet_head_sql()
TIMESHEET_TAIL_SQL = timesheet_tail_sql()
CSAT_ORIGIN_REPAIR_SQL = csat_origin_repair_sql()
CALL_GRID_BLOCKS_SQL = call_grid_blocks_sql()
CALL_GRID_LONG_SQL = call_grid_long_sql()
LATE_EXPORT_ROWS_SQL = late_export_rows_sql()
