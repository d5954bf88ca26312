-- Parties sharing exactly the same e-mail string, after dropping shared mailboxes.
WITH p AS (
  SELECT * FROM (
  SELECT c.id || '_email' AS contact_point_id, 'crm' AS source, c.id AS party_id, c.email FROM crm_contacts c
  UNION ALL
  SELECT user_email || '_web', 'web', user_email, user_email FROM (SELECT DISTINCT user_email FROM web_analytics)
  UNION ALL
  SELECT user_email || '_product', 'product', user_email, user_email FROM (SELECT DISTINCT user_email FROM product_usage)
  ) WHERE email IS NULL OR lower(trim(split_part(email, '@', 1))) NOT IN ('info', 'support')
),
k AS (SELECT *, source || ':' || party_id AS key FROM p),
g AS (SELECT email, min(key) AS uid, count(DISTINCT source) AS ns FROM k WHERE email IS NOT NULL GROUP BY email)
SELECT k.source, k.party_id, coalesce(g.uid, k.key) AS unified_id, coalesce(g.ns, 1)::INTEGER AS n_sources
FROM k LEFT JOIN g ON g.email = k.email
