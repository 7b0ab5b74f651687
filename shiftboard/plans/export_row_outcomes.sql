-- Rows per table, export file and outcome: reported, or the first reason why the daily report lacks them.
WITH known AS (
  SELECT 'login' AS kind, trim(lower(login), {ws}) AS who FROM roster WHERE login IS NOT NULL
  UNION SELECT 'name', trim(lower(attendance_name), {ws}) FROM roster WHERE login IS NOT NULL AND attendance_name IS NOT NULL
), exported AS (
  SELECT 'timesheet' AS table_name, source_file, 'name' AS kind, trim(lower(pseudo), {ws}) AS who,
         coalesce(hours_fr, 0) = 0 AND coalesce(hours_befr, 0) = 0 AND coalesce(hours_other, 0) = 0 AND coalesce(work_date, '0') = '0' AS empty,
         false AS undated, true AS wanted,
         true AS counted
  FROM timesheet
  UNION ALL
  SELECT 'voucher_requests' AS table_name, source_file, 'login' AS kind, trim(lower(created_by), {ws}) AS who,
         false AS empty,
         created_at IS NULL AS undated, true AS wanted,
         reason IS NOT NULL AS counted
  FROM voucher_requests
  UNION ALL
  SELECT 'backoffice_tally' AS table_name, source_file, 'login' AS kind, trim(lower(agent), {ws}) AS who,
         NOT (coalesce(sf, 0) <> 0 OR coalesce(oe_justified, 0) <> 0 OR coalesce(oe_closed, 0) <> 0 OR coalesce(oe_unjustified, 0) <> 0
              OR coalesce(reminders, 0) <> 0 OR coalesce(shipping_labels, 0) <> 0 OR coalesce(coupons, 0) <> 0) AS empty,
         false AS undated, true AS wanted,
         true AS counted
  FROM backoffice_tally
  UNION ALL
  SELECT 'order_tally' AS table_name, source_file, 'login' AS kind, trim(lower(agent), {ws}) AS who,
         false AS empty,
         tally_ts IS NULL AS undated, true AS wanted,
         coalesce(order_no, '') NOT IN ('', 'N/A', '#N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None') AS counted
  FROM order_tally
  UNION ALL
  SELECT 'request_tally' AS table_name, source_file, 'login' AS kind, trim(lower(agent), {ws}) AS who,
         false AS empty,
         processed_at IS NULL AS undated, true AS wanted,
         coalesce(request_no, '') NOT IN ('', 'N/A', '#N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None') AS counted
  FROM request_tally
  UNION ALL
  SELECT 'mail_messages' AS table_name, source_file, 'login' AS kind, trim(lower(created_by), {ws}) AS who,
         false AS empty,
         message_ts IS NULL AS undated, mailbox IN ('BEFR', 'FR') AS wanted,
         request_no IS NOT NULL AS counted
  FROM mail_messages
  UNION ALL
  SELECT 'archived_mails' AS table_name, source_file, 'login' AS kind, trim(lower(owner), {ws}) AS who,
         false AS empty,
         closed_at IS NULL AS undated, true AS wanted,
         status IS NOT NULL AS counted
  FROM archived_mails
  UNION ALL
  SELECT 'csat_surveys' AS table_name, source_file, 'login' AS kind, trim(lower(owner_last_name), {ws}) AS who,
         false AS empty,
         survey_date IS NULL AS undated, {repair:origin} IN ('Téléphone', 'E-mail') AS wanted,
         true AS counted
  FROM csat_surveys
  UNION ALL
  SELECT 'evaluations' AS table_name, source_file, 'login' AS kind, trim(lower(agent), {ws}) AS who,
         false AS empty,
         eval_date IS NULL AS undated, trim(call_type, {ws}) IN ('Mail 2021', 'Call entrant 2021') AS wanted,
         true AS counted
  FROM evaluations
  UNION ALL
  SELECT 'closed_cases' AS table_name, source_file, 'login' AS kind, trim(lower(owner), {ws}) AS who,
         false AS empty,
         closed_at IS NULL AS undated, true AS wanted,
         true AS counted
  FROM closed_cases
)
SELECT table_name, source_file,
       CASE WHEN empty THEN 'empty' WHEN undated THEN 'undated' WHEN e.who IS NULL THEN 'no agent'
            WHEN NOT coalesce(wanted, false) THEN 'other kind' WHEN k.who IS NULL THEN 'unknown agent'
            WHEN NOT counted THEN 'uncounted' ELSE 'reported' END AS outcome,
       count(*) AS n_rows
FROM exported e LEFT JOIN known k ON k.kind = e.kind AND k.who = e.who
GROUP BY ALL
