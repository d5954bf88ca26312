-- Each contact by presence in the web and product summaries.
WITH we AS (SELECT DISTINCT user_email AS e FROM web_analytics),
ue AS (SELECT DISTINCT user_email AS e FROM product_usage),
o AS (
  SELECT c.id AS contact_id,
         coalesce(c.email IN (SELECT e FROM we), false) AS in_web,
         coalesce(c.email IN (SELECT e FROM ue), false) AS in_product
  FROM crm_contacts c
)
SELECT contact_id, in_web, in_product,
  CASE WHEN in_web AND in_product THEN 'both' WHEN in_web THEN 'web_only' WHEN in_product THEN 'product_only' ELSE 'neither' END AS overlap
FROM o
