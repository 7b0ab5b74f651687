-- (feed, date, agent) keys found on more than one row of a feed; null is a key value.
SELECT 'production_hours' AS feed, date, agent, CAST(count(*) AS BIGINT) AS n_rows FROM {feed:production_hours} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'tally_ba', date, agent, count(*) FROM {feed:tally_ba} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'tally_bo', date, agent, count(*) FROM {feed:tally_bo} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'tally_pdd', date, agent, count(*) FROM {feed:tally_pdd} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'tally_rs', date, agent, count(*) FROM {feed:tally_rs} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'mail_volume', date, agent, count(*) FROM {feed:mail_volume} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'csat_scores', date, agent, count(*) FROM {feed:csat_scores} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'evaluation_scores', date, agent, count(*) FROM {feed:evaluation_scores} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'closed_case_counts', date, agent, count(*) FROM {feed:closed_case_counts} GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'call_metrics', date, agent, count(*) FROM {feed:call_metrics} GROUP BY ALL HAVING count(*) > 1
