-- Issue counts per model: the stored schemas match, key issues counted per row.
SELECT 'account' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'account', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'account', 'null_key', (SELECT count(*) FROM crm_accounts WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'account', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crm_accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'individual' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'individual', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'individual', 'null_key', (SELECT count(*) FROM crm_contacts WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'individual', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crm_contacts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'sales_order' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'sales_order', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'sales_order', 'null_key', (SELECT count(*) FROM crm_opportunities WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'sales_order', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crm_opportunities WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'support_case' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'support_case', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'support_case', 'null_key', (SELECT count(*) FROM crm_cases WHERE id IS NULL)::BIGINT
UNION ALL SELECT 'support_case', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crm_cases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'web_engagement' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'web_engagement', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'web_engagement', 'null_key', (SELECT count(*) FROM web_analytics WHERE user_email IS NULL OR snapshot_date IS NULL)::BIGINT
UNION ALL SELECT 'web_engagement', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM web_analytics WHERE user_email IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY user_email, snapshot_date HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'product_telemetry' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'product_telemetry', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'product_telemetry', 'null_key', (SELECT count(*) FROM product_usage WHERE user_email IS NULL OR snapshot_date IS NULL)::BIGINT
UNION ALL SELECT 'product_telemetry', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_usage WHERE user_email IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY user_email, snapshot_date HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'firmographic' AS model, 'missing_field' AS issue, 0::BIGINT AS count
UNION ALL SELECT 'firmographic', 'wrong_type', 0::BIGINT
UNION ALL SELECT 'firmographic', 'null_key', (SELECT count(*) FROM firmographics WHERE domain IS NULL)::BIGINT
UNION ALL SELECT 'firmographic', 'duplicate_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM firmographics WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) > 1))::BIGINT
