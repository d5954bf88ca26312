-- The contact reference: contacts with their account's name and website domain.
WITH a AS (SELECT id, name, CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END AS d FROM crm_accounts)
SELECT c.id AS contact_id, c.email, c.first_name, c.last_name, c.title, c.department, c.account_id,
       coalesce(a.name, '') AS account_name, coalesce(a.d, '') AS domain
FROM crm_contacts c LEFT JOIN a ON a.id = c.account_id
