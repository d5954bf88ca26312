-- Rows per model table: Engagement keeps every row, Profile one per key.
SELECT 'account' AS model, count(DISTINCT id)::BIGINT AS rows FROM crm_accounts
UNION ALL SELECT 'individual', count(DISTINCT id)::BIGINT FROM crm_contacts
UNION ALL SELECT 'sales_order', count(*)::BIGINT FROM crm_opportunities
UNION ALL SELECT 'support_case', count(*)::BIGINT FROM crm_cases
UNION ALL SELECT 'web_engagement', count(*)::BIGINT FROM web_analytics
UNION ALL SELECT 'product_telemetry', count(*)::BIGINT FROM product_usage
UNION ALL SELECT 'firmographic', count(DISTINCT regexp_replace(lower(trim(domain)), '^www\.', ''))::BIGINT FROM firmographics WHERE domain IS NOT NULL
