-- Closed cases per status per day and raw owner, with a total over all statuses.
SELECT date, trim(lower(owner), {ws}) AS agent, cases_closed, cases_awaiting, cases_duplicate, cases_spam,
       cases_total
FROM (
  SELECT CAST(closed_at AS DATE) AS date, owner,
         count(*) FILTER (WHERE trim(status, {ws}) = 'Fermée') AS cases_closed,
         count(*) FILTER (WHERE trim(status, {ws}) = 'Fermée en attente retour client') AS cases_awaiting,
         count(*) FILTER (WHERE trim(status, {ws}) = 'Doublon') AS cases_duplicate,
         count(*) FILTER (WHERE trim(status, {ws}) = 'Spam') AS cases_spam,
         count(*) AS cases_total
  FROM closed_cases
  WHERE closed_at IS NOT NULL AND owner IS NOT NULL
  GROUP BY 1, 2)
