-- Voucher requests with a reason per day and raw creator text; login normalized afterwards.
SELECT date, trim(lower(created_by), {ws}) AS agent, tally_ba
FROM (SELECT CAST(created_at AS DATE) AS date, created_by, CAST(count(reason) AS BIGINT) AS tally_ba
      FROM voucher_requests
      WHERE created_at IS NOT NULL AND created_by IS NOT NULL
      GROUP BY 1, 2)
