-- Declared hours beside recorded actions, per date and login with either.
WITH logins AS (
  SELECT DISTINCT trim(lower(login), {ws}) AS agent FROM roster WHERE login IS NOT NULL
), names AS (
  SELECT DISTINCT trim(lower(attendance_name), {ws}) AS name, trim(lower(login), {ws}) AS agent
  FROM roster WHERE login IS NOT NULL AND attendance_name IS NOT NULL
), sheet AS (
  SELECT CASE WHEN regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(work_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         trim(lower(pseudo), {ws}) AS name,
         coalesce(hours_fr, 0) + coalesce(hours_befr, 0) + coalesce(hours_other, 0) AS hours
  FROM timesheet
), declared AS (
  SELECT date, agent, sum(hours) AS declared_hours FROM sheet JOIN names USING (name) WHERE date IS NOT NULL GROUP BY ALL
), actions AS (
  SELECT created_by AS who, created_at AS done_at FROM voucher_requests
  UNION ALL SELECT created_by, message_ts FROM mail_messages
  UNION ALL SELECT owner, closed_at FROM archived_mails
  UNION ALL SELECT owner, closed_at FROM closed_cases
), known AS (
  SELECT CAST(done_at AS DATE) AS date, agent, done_at,
         done_at - lag(done_at) OVER (PARTITION BY CAST(done_at AS DATE), agent ORDER BY done_at) AS gap
  FROM actions JOIN logins ON agent = trim(lower(who), {ws}) WHERE done_at IS NOT NULL
), spans AS (
  SELECT date, agent, count(*) AS n_actions, min(done_at) AS first_at, max(done_at) AS last_at,
         coalesce(max(epoch(gap)), 0) / 3600 AS longest_gap_h
  FROM known GROUP BY ALL
)
SELECT date, agent, declared_hours, coalesce(n_actions, 0) AS n_actions, first_at, last_at, longest_gap_h
FROM declared FULL JOIN spans USING (date, agent)
