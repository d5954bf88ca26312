-- Generated first.last e-mails at the account domain, repeats numbered by contact id.
WITH a AS (SELECT id, CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END AS d FROM crm_accounts),
c AS (
  SELECT c.id, c.account_id, a.d,
         replace(lower(trim(c.first_name)) || '.' || lower(trim(c.last_name)), ' ', '') AS base
  FROM crm_contacts c JOIN a ON a.id = c.account_id
  WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL AND a.d <> ''
),
n AS (SELECT *, row_number() OVER (PARTITION BY account_id, base ORDER BY id) AS rn FROM c)
SELECT id, account_id, base || CASE WHEN rn = 1 THEN '' ELSE rn::VARCHAR END || '@' || d AS generated_email FROM n
