-- Phone and e-mail satisfaction sums per day and raw owner, after repairing the channel label.
WITH fixed AS (
  SELECT CAST(survey_date AS DATE) AS date, owner_last_name AS owner, courtesy, resolution,
         {repair:origin} AS origin
  FROM csat_surveys WHERE survey_date IS NOT NULL AND owner_last_name IS NOT NULL
)
SELECT date, trim(lower(owner), {ws}) AS agent,
       CASE WHEN count(*) FILTER (WHERE origin = 'Téléphone') > 0
            THEN coalesce(sum(courtesy) FILTER (WHERE origin = 'Téléphone'), 0) END AS courtesy_phone,
       CASE WHEN count(*) FILTER (WHERE origin = 'Téléphone') > 0
            THEN coalesce(sum(resolution) FILTER (WHERE origin = 'Téléphone'), 0) END AS resolution_phone,
       CASE WHEN count(*) FILTER (WHERE origin = 'E-mail') > 0
            THEN coalesce(sum(courtesy) FILTER (WHERE origin = 'E-mail'), 0) END AS courtesy_mail,
       CASE WHEN count(*) FILTER (WHERE origin = 'E-mail') > 0
            THEN coalesce(sum(resolution) FILTER (WHERE origin = 'E-mail'), 0) END AS resolution_mail
FROM fixed
WHERE origin IN ('Téléphone', 'E-mail')
GROUP BY date, owner
