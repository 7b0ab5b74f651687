-- Typed back-office totals of rows showing any activity, unaggregated.
SELECT CAST(work_date AS DATE) AS date, trim(lower(agent), {ws}) AS agent, total AS tally_bo
FROM backoffice_tally
WHERE coalesce(sf, 0) <> 0 OR coalesce(oe_justified, 0) <> 0 OR coalesce(oe_closed, 0) <> 0
   OR coalesce(oe_unjustified, 0) <> 0 OR coalesce(reminders, 0) <> 0 OR coalesce(shipping_labels, 0) <> 0
   OR coalesce(coupons, 0) <> 0
