-- Website, description and opportunity name labels.
WITH a AS (SELECT id, name, industry, CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END AS d FROM crm_accounts)
SELECT o.id, o.account_id,
  CASE WHEN a.d <> '' THEN 'https://www.' || a.d END AS derived_website,
  CASE WHEN a.industry IS NOT NULL THEN a.industry || ' company' END AS derived_description,
  CASE WHEN a.name IS NULL OR o.type IS NULL OR o.stage_name IS NULL THEN NULL
       ELSE substr(a.name || ' - ' || o.type || ' (' || split_part(o.stage_name, '/', 1) || ')', 1, 120) END AS derived_name
FROM crm_opportunities o JOIN a ON a.id = o.account_id
