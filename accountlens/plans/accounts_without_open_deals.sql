-- Accounts with no open opportunity and their total number of opportunities.
SELECT a.id AS account_id, count(o.id)::BIGINT AS total_deals
FROM crm_accounts a LEFT JOIN crm_opportunities o ON o.account_id = a.id
GROUP BY a.id
HAVING count(o.id) FILTER (WHERE o.stage_name IS NOT NULL AND o.stage_name NOT IN ('Closed Won', 'Closed Lost')) = 0
