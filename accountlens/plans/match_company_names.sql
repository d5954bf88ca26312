-- Account and firmographic company names with equal company keys.
WITH a AS (SELECT id, trim(regexp_replace(regexp_replace(lower(trim(name)), '\s+', ' ', 'g'), '((\s*,\s*|\s+)(inc|inc\.|llc|corp|corp\.|ltd|gmbh))+$', '')) AS k FROM crm_accounts WHERE name IS NOT NULL),
f AS (SELECT DISTINCT company_name FROM firmographics WHERE company_name IS NOT NULL)
SELECT a.id AS account_id, f.company_name, trim(regexp_replace(regexp_replace(lower(trim(f.company_name)), '\s+', ' ', 'g'), '((\s*,\s*|\s+)(inc|inc\.|llc|corp|corp\.|ltd|gmbh))+$', '')) AS company_key
FROM a JOIN f ON trim(regexp_replace(regexp_replace(lower(trim(f.company_name)), '\s+', ' ', 'g'), '((\s*,\s*|\s+)(inc|inc\.|llc|corp|corp\.|ltd|gmbh))+$', '')) = a.k
