-- One profile per unified person, fields first non-null in source order crm, product, web.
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
),
u AS (SELECT DISTINCT * FROM product_usage WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')),
w AS (SELECT DISTINCT * FROM web_analytics WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')),
us AS (SELECT nullif(lower(trim(user_email)), '') AS party_id, max(feature_adoption_score) AS s FROM u GROUP BY 1),
ws AS (SELECT nullif(lower(trim(user_email)), '') AS party_id, max(page_views_30d) AS v FROM w GROUP BY 1),
r AS (
  SELECT l.unified_id, l.source, l.party_id,
         CASE l.source WHEN 'crm' THEN 0 WHEN 'product' THEN 1 ELSE 2 END AS rk,
         CASE WHEN l.source = 'crm' THEN nullif(lower(trim(c.email)), '') ELSE l.party_id END AS email_value,
         c.first_name, c.last_name, c.title, c.account_id,
         CASE WHEN l.source = 'product' THEN us.s END AS s,
         CASE WHEN l.source = 'web' THEN ws.v END AS v
  FROM links l
  LEFT JOIN crm_contacts c ON l.source = 'crm' AND c.id = l.party_id
  LEFT JOIN us ON l.source = 'product' AND us.party_id = l.party_id
  LEFT JOIN ws ON l.source = 'web' AND ws.party_id = l.party_id
)
SELECT unified_id,
  arg_min(email_value, struct_pack(a := rk, b := party_id)) AS email,
  arg_min(first_name, struct_pack(a := rk, b := party_id)) AS first_name,
  arg_min(last_name, struct_pack(a := rk, b := party_id)) AS last_name,
  arg_min(title, struct_pack(a := rk, b := party_id)) AS title,
  arg_min(account_id, struct_pack(a := rk, b := party_id)) AS account_id,
  max(s)::INTEGER AS feature_adoption_score, max(v)::INTEGER AS page_views_30d,
  count(DISTINCT source)::INTEGER AS n_sources
FROM r GROUP BY unified_id
