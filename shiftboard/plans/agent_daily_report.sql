-- The seven feeds full-outer-joined on (date, agent) with null-safe keys, translated through the roster, sorted.
WITH f1 AS {feed:production_hours},
f2 AS {feed:activity_tally},
f3 AS {feed:mail_volume},
f4 AS {feed:csat_scores},
f5 AS {feed:evaluation_scores},
f6 AS {feed:closed_case_counts},
f7 AS {feed:call_metrics},
j2 AS (
  SELECT coalesce(f1.date, f2.date) AS date, coalesce(f1.agent, f2.agent) AS agent,
         f1.hours_fr, f1.hours_befr, f1.hours_other, f2.tally_ba, f2.tally_bo, f2.tally_pdd, f2.tally_rs
  FROM f1 FULL OUTER JOIN f2 ON f1.date IS NOT DISTINCT FROM f2.date AND f1.agent IS NOT DISTINCT FROM f2.agent
), j3 AS (
  SELECT coalesce(j2.date, f3.date) AS date, coalesce(j2.agent, f3.agent) AS agent,
         j2.* EXCLUDE (date, agent), f3.mails_befr, f3.mails_fr, f3.mails_archived
  FROM j2 FULL OUTER JOIN f3 ON j2.date IS NOT DISTINCT FROM f3.date AND j2.agent IS NOT DISTINCT FROM f3.agent
), j4 AS (
  SELECT coalesce(j3.date, f4.date) AS date, coalesce(j3.agent, f4.agent) AS agent,
         j3.* EXCLUDE (date, agent), f4.courtesy_phone, f4.resolution_phone, f4.courtesy_mail, f4.resolution_mail
  FROM j3 FULL OUTER JOIN f4 ON j3.date IS NOT DISTINCT FROM f4.date AND j3.agent IS NOT DISTINCT FROM f4.agent
), j5 AS (
  SELECT coalesce(j4.date, f5.date) AS date, coalesce(j4.agent, f5.agent) AS agent,
         j4.* EXCLUDE (date, agent), f5.evals_mail, f5.marks_mail, f5.evals_call, f5.marks_call
  FROM j4 FULL OUTER JOIN f5 ON j4.date IS NOT DISTINCT FROM f5.date AND j4.agent IS NOT DISTINCT FROM f5.agent
), j6 AS (
  SELECT coalesce(j5.date, f6.date) AS date, coalesce(j5.agent, f6.agent) AS agent,
         j5.* EXCLUDE (date, agent), f6.cases_closed, f6.cases_awaiting, f6.cases_duplicate, f6.cases_spam,
         f6.cases_total
  FROM j5 FULL OUTER JOIN f6 ON j5.date IS NOT DISTINCT FROM f6.date AND j5.agent IS NOT DISTINCT FROM f6.agent
), j7 AS (
  SELECT coalesce(j6.date, f7.date) AS date, coalesce(j6.agent, f7.agent) AS agent,
         j6.* EXCLUDE (date, agent), f7.calls_handled, f7.mean_handling_s, f7.mean_talk_s, f7.calls_outbound
  FROM j6 FULL OUTER JOIN f7 ON j6.date IS NOT DISTINCT FROM f7.date AND j6.agent IS NOT DISTINCT FROM f7.agent
), r AS {feed:roster_snapshot}
SELECT j7.date, r.name AS agent, j7.* EXCLUDE (date, agent), r.team
FROM j7 JOIN r ON r.login = j7.agent
ORDER BY agent NULLS LAST, j7.date NULLS LAST
