-- Accounts linked transitively by company key or non-empty website domain, in groups of two or more.
WITH RECURSIVE
raw_edges AS (
  SELECT id AS node, 'name:' || trim(regexp_replace(regexp_replace(lower(trim(name)), '\s+', ' ', 'g'), '((\s*,\s*|\s+)(inc|inc\.|llc|corp|corp\.|ltd|gmbh))+$', '')) AS ident FROM crm_accounts
  UNION ALL SELECT id, 'domain:' || CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END FROM crm_accounts WHERE CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END <> ''
),
edges AS (SELECT DISTINCT node, ident FROM raw_edges WHERE ident IS NOT NULL),
reach(node, other) AS (
  SELECT id, id FROM crm_accounts
  UNION
  SELECT r.node, e2.node FROM reach r JOIN edges e1 ON e1.node = r.other JOIN edges e2 ON e2.ident = e1.ident
),
g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
s AS (SELECT group_id, count(*) AS n FROM g GROUP BY group_id)
SELECT g.node AS account_id, g.group_id, s.n::BIGINT AS group_size FROM g JOIN s USING (group_id) WHERE s.n >= 2
