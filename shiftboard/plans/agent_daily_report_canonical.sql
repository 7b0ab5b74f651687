-- One row per (date, rostered login): keys normalized before grouping, feeds reduced per key, ambiguous rows rejected.
WITH r AS {feed:roster_snapshot},
good AS (
  SELECT login, any_value(name) AS name, any_value(team) AS team FROM r
  WHERE login IS NOT NULL GROUP BY login HAVING count(*) = 1
),
names AS (SELECT DISTINCT name, login FROM r WHERE name IS NOT NULL),
hours AS (
  SELECT date, agent, sum(hours_fr) AS hours_fr, sum(hours_befr) AS hours_befr, sum(hours_other) AS hours_other
  FROM (
    SELECT CASE WHEN regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(work_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           n.login AS agent,
           CASE WHEN tot > 0 THEN coalesce(hours_fr, 0) ELSE hours_fr END AS hours_fr,
           CASE WHEN tot > 0 THEN coalesce(hours_befr, 0) ELSE hours_befr END AS hours_befr,
           CASE WHEN tot > 0 THEN coalesce(hours_other, 0) ELSE hours_other END AS hours_other
    FROM (SELECT *, coalesce(hours_fr, 0) + coalesce(hours_befr, 0) + coalesce(hours_other, 0) AS tot
          FROM timesheet
          WHERE NOT ((work_date IS NULL OR work_date = '0') AND coalesce(hours_fr, 0) = 0
                     AND coalesce(hours_befr, 0) = 0 AND coalesce(hours_other, 0) = 0)) t
    JOIN names n ON n.name = trim(lower(t.pseudo), {ws})
  ) GROUP BY date, agent
),
ba AS (
  SELECT CAST(created_at AS DATE) AS date, trim(lower(created_by), {ws}) AS agent, count(reason) AS tally_ba
  FROM voucher_requests WHERE created_at IS NOT NULL AND created_by IS NOT NULL GROUP BY 1, 2
),
bo AS (
  SELECT CAST(work_date AS DATE) AS date, trim(lower(agent), {ws}) AS agent, sum(total) AS tally_bo
  FROM backoffice_tally
  WHERE coalesce(sf, 0) <> 0 OR coalesce(oe_justified, 0) <> 0 OR coalesce(oe_closed, 0) <> 0
     OR coalesce(oe_unjustified, 0) <> 0 OR coalesce(reminders, 0) <> 0 OR coalesce(shipping_labels, 0) <> 0
     OR coalesce(coupons, 0) <> 0
  GROUP BY 1, 2
),
pdd AS {feed:tally_pdd},
rs AS {feed:tally_rs},
mail AS {feed:mail_volume_canonical},
csat AS (
  SELECT date, agent,
         CASE WHEN count(*) FILTER (WHERE origin = 'Téléphone') > 0
              THEN coalesce(sum(courtesy) FILTER (WHERE origin = 'Téléphone'), 0) END AS courtesy_phone,
         CASE WHEN count(*) FILTER (WHERE origin = 'Téléphone') > 0
              THEN coalesce(sum(resolution) FILTER (WHERE origin = 'Téléphone'), 0) END AS resolution_phone,
         CASE WHEN count(*) FILTER (WHERE origin = 'E-mail') > 0
              THEN coalesce(sum(courtesy) FILTER (WHERE origin = 'E-mail'), 0) END AS courtesy_mail,
         CASE WHEN count(*) FILTER (WHERE origin = 'E-mail') > 0
              THEN coalesce(sum(resolution) FILTER (WHERE origin = 'E-mail'), 0) END AS resolution_mail
  FROM (SELECT CAST(survey_date AS DATE) AS date, trim(lower(owner_last_name), {ws}) AS agent,
               {repair:origin} AS origin, courtesy, resolution
        FROM csat_surveys WHERE survey_date IS NOT NULL AND owner_last_name IS NOT NULL)
  WHERE origin IN ('Téléphone', 'E-mail')
  GROUP BY date, agent
),
ev AS {feed:evaluation_scores},
cases AS {feed:closed_case_counts_canonical},
calls AS (
  SELECT date, agent, any_value(calls_handled) AS calls_handled, any_value(mean_handling_s) AS mean_handling_s,
         any_value(mean_talk_s) AS mean_talk_s, any_value(calls_outbound) AS calls_outbound
  FROM {feed:call_metrics} GROUP BY date, agent HAVING count(*) = 1
),
keys AS (
  SELECT date, agent FROM hours UNION SELECT date, agent FROM ba UNION SELECT date, agent FROM bo
  UNION SELECT date, agent FROM pdd UNION SELECT date, agent FROM rs UNION SELECT date, agent FROM mail
  UNION SELECT date, agent FROM csat UNION SELECT date, agent FROM ev UNION SELECT date, agent FROM cases
  UNION SELECT date, agent FROM calls
)
SELECT k.date, g.name AS agent, hours.hours_fr, hours.hours_befr, hours.hours_other,
       CAST(ba.tally_ba AS BIGINT) AS tally_ba, bo.tally_bo, pdd.tally_pdd, rs.tally_rs,
       mail.mails_befr, mail.mails_fr, mail.mails_archived,
       csat.courtesy_phone, csat.resolution_phone, csat.courtesy_mail, csat.resolution_mail,
       ev.evals_mail, ev.marks_mail, ev.evals_call, ev.marks_call,
       cases.cases_closed, cases.cases_awaiting, cases.cases_duplicate, cases.cases_spam, cases.cases_total,
       calls.calls_handled, calls.mean_handling_s, calls.mean_talk_s, calls.calls_outbound, g.team
FROM keys k
JOIN good g ON g.login = k.agent
LEFT JOIN hours ON hours.date IS NOT DISTINCT FROM k.date AND hours.agent = k.agent
LEFT JOIN ba ON ba.date IS NOT DISTINCT FROM k.date AND ba.agent = k.agent
LEFT JOIN bo ON bo.date IS NOT DISTINCT FROM k.date AND bo.agent = k.agent
LEFT JOIN pdd ON pdd.date IS NOT DISTINCT FROM k.date AND pdd.agent = k.agent
LEFT JOIN rs ON rs.date IS NOT DISTINCT FROM k.date AND rs.agent = k.agent
LEFT JOIN mail ON mail.date IS NOT DISTINCT FROM k.date AND mail.agent = k.agent
LEFT JOIN csat ON csat.date IS NOT DISTINCT FROM k.date AND csat.agent = k.agent
LEFT JOIN ev ON ev.date IS NOT DISTINCT FROM k.date AND ev.agent = k.agent
LEFT JOIN cases ON cases.date IS NOT DISTINCT FROM k.date AND cases.agent = k.agent
LEFT JOIN calls ON calls.date IS NOT DISTINCT FROM k.date AND calls.agent = k.agent
ORDER BY agent NULLS LAST, k.date NULLS LAST
