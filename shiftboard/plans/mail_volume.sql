-- Mail counts per day and raw agent spelling, normalized, full-outer-joined and zero-filled.
WITH befr AS (
  SELECT CAST(message_ts AS DATE) AS date, trim(lower(created_by), {ws}) AS agent, count(request_no) AS n
  FROM mail_messages WHERE mailbox = 'BEFR' AND message_ts IS NOT NULL AND created_by IS NOT NULL
  GROUP BY CAST(message_ts AS DATE), created_by
), fr AS (
  SELECT CAST(message_ts AS DATE) AS date, trim(lower(created_by), {ws}) AS agent, count(request_no) AS n
  FROM mail_messages WHERE mailbox = 'FR' AND message_ts IS NOT NULL AND created_by IS NOT NULL
  GROUP BY CAST(message_ts AS DATE), created_by
), arch AS (
  SELECT CAST(closed_at AS DATE) AS date, trim(lower(owner), {ws}) AS agent, count(status) AS n
  FROM archived_mails WHERE closed_at IS NOT NULL AND owner IS NOT NULL
  GROUP BY CAST(closed_at AS DATE), owner
), bf AS (
  SELECT coalesce(befr.date, fr.date) AS date, coalesce(befr.agent, fr.agent) AS agent,
         befr.n AS mails_befr, fr.n AS mails_fr
  FROM befr FULL OUTER JOIN fr ON befr.date = fr.date AND befr.agent = fr.agent
)
SELECT coalesce(bf.date, arch.date) AS date, coalesce(bf.agent, arch.agent) AS agent,
       CAST(coalesce(bf.mails_befr, 0) AS BIGINT) AS mails_befr,
       CAST(coalesce(bf.mails_fr, 0) AS BIGINT) AS mails_fr,
       CAST(coalesce(arch.n, 0) AS BIGINT) AS mails_archived
FROM bf FULL OUTER JOIN arch ON bf.date = arch.date AND bf.agent = arch.agent
