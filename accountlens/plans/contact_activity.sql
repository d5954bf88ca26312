-- Each contact with its latest web and usage summary row by exact e-mail.
WITH u AS (SELECT DISTINCT * FROM product_usage WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')),
w AS (SELECT DISTINCT * FROM web_analytics WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')),
ca AS (
  SELECT c.id AS contact_id, c.account_id, c.email, c.title, w.page_views_30d, w.demo_page_visits,
         u.feature_adoption_score, u.api_calls_30d
  FROM crm_contacts c LEFT JOIN w ON w.user_email = c.email LEFT JOIN u ON u.user_email = c.email
)
SELECT contact_id, account_id, email, page_views_30d, demo_page_visits, feature_adoption_score, api_calls_30d FROM ca
