-- Rows of each source table.
SELECT 'crm_accounts' AS table_name, count(*)::BIGINT AS rows FROM crm_accounts
UNION ALL SELECT 'crm_contacts' AS table_name, count(*)::BIGINT AS rows FROM crm_contacts
UNION ALL SELECT 'crm_opportunities' AS table_name, count(*)::BIGINT AS rows FROM crm_opportunities
UNION ALL SELECT 'crm_cases' AS table_name, count(*)::BIGINT AS rows FROM crm_cases
UNION ALL SELECT 'web_analytics' AS table_name, count(*)::BIGINT AS rows FROM web_analytics
UNION ALL SELECT 'product_usage' AS table_name, count(*)::BIGINT AS rows FROM product_usage
UNION ALL SELECT 'firmographics' AS table_name, count(*)::BIGINT AS rows FROM firmographics
UNION ALL SELECT 'web_events' AS table_name, count(*)::BIGINT AS rows FROM web_events
UNION ALL SELECT 'usage_events' AS table_name, count(*)::BIGINT AS rows FROM usage_events
UNION ALL SELECT 'account_updates' AS table_name, count(*)::BIGINT AS rows FROM account_updates
UNION ALL SELECT 'sales_users' AS table_name, count(*)::BIGINT AS rows FROM sales_users
