-- Accounts with their cases and deals, the per-account product of both.
SELECT a.id AS account_id, cs.id AS case_id, cs.status, o.id AS deal_id, o.stage_name
FROM crm_accounts a
LEFT JOIN crm_cases cs ON cs.account_id = a.id
LEFT JOIN crm_opportunities o ON o.account_id = a.id
