-- Capped means of page views and demo visits over contact/web pairs of the latest web load.
WITH w AS (
  SELECT DISTINCT * FROM web_analytics
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')
),
p AS (
  SELECT c.account_id, avg(w.page_views_30d) AS v, avg(w.demo_page_visits) AS d
  FROM crm_contacts c JOIN w ON w.user_email = c.email
  GROUP BY c.account_id
)
SELECT a.id AS account_id,
       50.0::DOUBLE * least(coalesce(p.v, 0) / 500.0::DOUBLE, 1.0::DOUBLE)
     + 50.0::DOUBLE * least(coalesce(p.d, 0) / 3.0::DOUBLE, 1.0::DOUBLE) AS web_engagement
FROM crm_accounts a LEFT JOIN p ON p.account_id = a.id
