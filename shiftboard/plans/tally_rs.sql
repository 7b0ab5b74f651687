-- Request numbers present per processing day and normalized agent.
SELECT CAST(processed_at AS DATE) AS date, trim(lower(agent), {ws}) AS agent,
       CAST(count(*) FILTER (WHERE request_no IS NOT NULL
            AND request_no NOT IN ('', 'N/A', '#N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')) AS BIGINT)
         AS tally_rs
FROM request_tally
WHERE processed_at IS NOT NULL AND agent IS NOT NULL
GROUP BY 1, 2
