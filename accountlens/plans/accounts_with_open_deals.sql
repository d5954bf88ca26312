-- Accounts with at least one open opportunity, count and value of the open ones.
SELECT a.id AS account_id, count(*)::BIGINT AS open_deals, coalesce(sum(o.amount), 0)::BIGINT AS open_amount
FROM crm_accounts a JOIN crm_opportunities o ON o.account_id = a.id
WHERE o.stage_name IS NOT NULL AND o.stage_name NOT IN ('Closed Won', 'Closed Lost')
GROUP BY a.id
