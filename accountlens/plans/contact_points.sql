-- One contact point per CRM contact and per distinct activity e-mail string.
SELECT c.id || '_email' AS contact_point_id, 'crm' AS source, c.id AS party_id, c.email FROM crm_contacts c
  UNION ALL
  SELECT user_email || '_web', 'web', user_email, user_email FROM (SELECT DISTINCT user_email FROM web_analytics)
  UNION ALL
  SELECT user_email || '_product', 'product', user_email, user_email FROM (SELECT DISTINCT user_email FROM product_usage)
