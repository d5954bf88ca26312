-- 100 minus 15 per open case and 25 more per escalated case, floored at 0.
WITH s AS (
  SELECT account_id,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed') AS o,
         count(*) FILTER (WHERE status = 'Escalated') AS e
  FROM crm_cases GROUP BY account_id
)
SELECT a.id AS account_id,
       greatest(100 - 15 * coalesce(s.o, 0) - 25 * coalesce(s.e, 0), 0)::INTEGER AS support_health,
       coalesce(s.o, 0)::BIGINT AS open_cases,
       coalesce(s.e, 0)::BIGINT AS escalated_cases
FROM crm_accounts a LEFT JOIN s ON s.account_id = a.id
