-- Audit rows of run run-0001 for the account briefing: one per active user and owned account.
SELECT 'run-0001' AS run_id, u.user_id AS principal, 'account_briefing' AS output, a.id AS account_id,
       list_sort(list_distinct(list_filter(u.permitted_fields, lambda f: f IN ('account_id', 'name', 'industry', 'health_score', 'segment', 'funding_stage', 'employee_count', 'page_views', 'demo_visits', 'adoption', 'api_calls', 'last_login', 'open_cases', 'escalated_cases', 'open_deals', 'open_amount', 'contacts')))) AS fields,
       ['crm_accounts', 'crm_cases', 'crm_contacts', 'crm_opportunities', 'firmographics', 'product_usage', 'web_analytics'] AS sources
FROM sales_users u JOIN crm_accounts a ON a.owner_id = u.user_id
WHERE u.is_active
