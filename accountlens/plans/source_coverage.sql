-- Contacts covered and excluded per activity source, with the floored percentage.
WITH we AS (SELECT DISTINCT user_email AS e FROM web_analytics),
ue AS (SELECT DISTINCT user_email AS e FROM product_usage),
o AS (
  SELECT c.id AS contact_id,
         coalesce(c.email IN (SELECT e FROM we), false) AS in_web,
         coalesce(c.email IN (SELECT e FROM ue), false) AS in_product
  FROM crm_contacts c
)
SELECT 'web' AS source, count(*)::BIGINT AS contacts, count(*) FILTER (WHERE in_web)::BIGINT AS covered,
       (count(*) - count(*) FILTER (WHERE in_web))::BIGINT AS excluded,
       (CASE WHEN count(*) = 0 THEN 0 ELSE (100 * count(*) FILTER (WHERE in_web)) // count(*) END)::INTEGER AS covered_pct
FROM o
UNION ALL
SELECT 'product', count(*)::BIGINT, count(*) FILTER (WHERE in_product)::BIGINT,
       (count(*) - count(*) FILTER (WHERE in_product))::BIGINT,
       (CASE WHEN count(*) = 0 THEN 0 ELSE (100 * count(*) FILTER (WHERE in_product)) // count(*) END)::INTEGER
FROM o
