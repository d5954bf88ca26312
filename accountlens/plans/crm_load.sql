-- Rows read, loaded and rejected per CRM export under the load rules.
WITH acc AS (SELECT * FROM crm_accounts WHERE NOT (name IS NULL OR regexp_matches(name, '^\s*$'))),
con AS (SELECT * FROM crm_contacts WHERE NOT (last_name IS NULL OR regexp_matches(last_name, '^\s*$')) AND account_id IN (SELECT id FROM acc)),
opp AS (
  SELECT * FROM crm_opportunities
  WHERE NOT (name IS NULL OR regexp_matches(name, '^\s*$')) AND stage_name IS NOT NULL AND close_date IS NOT NULL AND account_id IN (SELECT id FROM acc)
),
cas AS (SELECT * FROM crm_cases WHERE account_id IN (SELECT id FROM acc)),
r AS (
  SELECT 'crm_accounts' AS table_name, (SELECT count(*) FROM crm_accounts) AS total_rows, (SELECT count(*) FROM acc) AS loaded_rows
  UNION ALL SELECT 'crm_contacts', (SELECT count(*) FROM crm_contacts), (SELECT count(*) FROM con)
  UNION ALL SELECT 'crm_opportunities', (SELECT count(*) FROM crm_opportunities), (SELECT count(*) FROM opp)
  UNION ALL SELECT 'crm_cases', (SELECT count(*) FROM crm_cases), (SELECT count(*) FROM cas)
)
SELECT table_name, total_rows::BIGINT AS total_rows, loaded_rows::BIGINT AS loaded_rows, (total_rows - loaded_rows)::BIGINT AS rejected_rows
FROM r
