-- Accounts with the external ids seen for their domain in product usage.
WITH ad AS (SELECT id, CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END AS d FROM crm_accounts),
x AS (SELECT DISTINCT lower(trim(company_domain)) AS d, account_id_external FROM product_usage WHERE account_id_external IS NOT NULL)
SELECT ad.id AS account_id, ad.d AS domain, x.account_id_external
FROM ad LEFT JOIN x ON x.d = ad.d AND ad.d <> ''
