-- Pipeline metrics per industry from the account and sales-order models.
SELECT a.industry, count(DISTINCT a.id)::BIGINT AS accounts, count(o.id)::BIGINT AS deals,
       count(*) FILTER (WHERE o.stage_name IS NOT NULL AND o.stage_name NOT IN ('Closed Won', 'Closed Lost'))::BIGINT AS open_deals,
       coalesce(sum(CASE WHEN o.stage_name NOT IN ('Closed Won', 'Closed Lost') THEN o.amount END), 0)::BIGINT AS open_pipeline,
       count(*) FILTER (WHERE o.stage_name = 'Closed Won')::BIGINT AS won,
       count(*) FILTER (WHERE o.stage_name = 'Closed Lost')::BIGINT AS lost,
       count(*) FILTER (WHERE o.stage_name = 'Closed Won')::DOUBLE
         / nullif(count(*) FILTER (WHERE o.stage_name IN ('Closed Won', 'Closed Lost')), 0)::DOUBLE AS win_rate,
       coalesce(sum(CASE WHEN o.stage_name NOT IN ('Closed Won', 'Closed Lost') THEN o.amount END), 0)::DOUBLE
         / nullif(count(*) FILTER (WHERE o.stage_name IS NOT NULL AND o.stage_name NOT IN ('Closed Won', 'Closed Lost')), 0)::DOUBLE AS mean_open_deal
FROM crm_accounts a LEFT JOIN crm_opportunities o ON o.account_id = a.id
GROUP BY a.industry
