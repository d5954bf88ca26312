-- Per contact account id, the contact with most API calls, then page views, then smallest id.
WITH u AS (SELECT DISTINCT * FROM product_usage WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')),
w AS (SELECT DISTINCT * FROM web_analytics WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')),
ca AS (
  SELECT c.id AS contact_id, c.account_id, c.email, c.title, w.page_views_30d, w.demo_page_visits,
         u.feature_adoption_score, u.api_calls_30d
  FROM crm_contacts c LEFT JOIN w ON w.user_email = c.email LEFT JOIN u ON u.user_email = c.email
)
SELECT account_id, contact_id, email, api_calls_30d, page_views_30d FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY api_calls_30d DESC NULLS LAST, page_views_30d DESC NULLS LAST, contact_id) AS rn
  FROM ca WHERE account_id IS NOT NULL
) WHERE rn = 1
