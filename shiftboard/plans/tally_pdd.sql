-- Order numbers present per day and normalized agent.
SELECT CAST(tally_ts AS DATE) AS date, trim(lower(agent), {ws}) AS agent,
       CAST(count(*) FILTER (WHERE order_no IS NOT NULL
            AND order_no NOT IN ('', 'N/A', '#N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')) AS BIGINT)
         AS tally_pdd
FROM order_tally
WHERE tally_ts IS NOT NULL AND agent IS NOT NULL
GROUP BY 1, 2
