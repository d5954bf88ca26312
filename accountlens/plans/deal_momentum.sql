-- Mean recorded probability of open opportunities; 0 when none.
WITH m AS (
  SELECT account_id,
         avg(probability) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')) AS m
  FROM crm_opportunities GROUP BY account_id
)
SELECT a.id AS account_id, coalesce(m.m, 0)::DOUBLE AS deal_momentum
FROM crm_accounts a LEFT JOIN m ON m.account_id = a.id
