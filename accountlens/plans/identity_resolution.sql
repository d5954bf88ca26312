-- Parties linked transitively by shared normalised e-mail; unified id is the smallest member.
WITH RECURSIVE nodes AS (
  SELECT 'crm' AS source, id AS party_id FROM crm_contacts
  UNION ALL SELECT DISTINCT 'web', nullif(lower(trim(user_email)), '') FROM web_analytics WHERE nullif(lower(trim(user_email)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'product', nullif(lower(trim(user_email)), '') FROM product_usage WHERE nullif(lower(trim(user_email)), '') IS NOT NULL
),
keyed AS (SELECT source, party_id, source || ':' || party_id AS node FROM nodes),
raw_edges AS (
  SELECT 'crm:' || id AS node, nullif(lower(trim(email)), '') AS ident FROM crm_contacts
  UNION ALL SELECT 'crm:' || id, nullif(lower(trim(alternate_email)), '') FROM crm_contacts
  UNION ALL SELECT 'web:' || nullif(lower(trim(user_email)), ''), nullif(lower(trim(user_email)), '') FROM web_analytics
  UNION ALL SELECT 'product:' || nullif(lower(trim(user_email)), ''), nullif(lower(trim(user_email)), '') FROM product_usage
),
edges AS (SELECT DISTINCT node, ident FROM raw_edges WHERE ident IS NOT NULL AND lower(trim(split_part(ident, '@', 1))) NOT IN ('info', 'support')),
reach(node, other) AS (
  SELECT node, node FROM keyed
  UNION
  SELECT r.node, e2.node FROM reach r JOIN edges e1 ON e1.node = r.other JOIN edges e2 ON e2.ident = e1.ident
),
links AS (
  SELECT k.source, k.party_id, min(r.other) AS unified_id
  FROM keyed k JOIN reach r ON r.node = k.node GROUP BY k.source, k.party_id
)
SELECT source, party_id, unified_id FROM links
