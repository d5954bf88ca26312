-- Accounts with the latest enrichment of their website domain.
WITH f AS (SELECT *, regexp_replace(lower(trim(domain)), '^www\.', '') AS k FROM firmographics WHERE domain IS NOT NULL),
fl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY enriched_at DESC, domain DESC) AS rn FROM f)
  WHERE rn = 1
),
ad AS (SELECT id, nullif(CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END, '') AS d FROM crm_accounts)
SELECT ad.id AS account_id, ad.d AS domain, fl.employee_count, fl.annual_revenue_estimate, fl.funding_stage, fl.tech_stack_tags
FROM ad LEFT JOIN fl ON fl.k = ad.d
