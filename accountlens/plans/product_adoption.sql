-- Mean adoption over contact/usage pairs of the latest usage load on or before 2026-03-31; 0 when none.
WITH u AS (
  SELECT DISTINCT * FROM product_usage
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')
),
p AS (
  SELECT c.account_id, avg(u.feature_adoption_score) AS a
  FROM crm_contacts c JOIN u ON u.user_email = c.email
  GROUP BY c.account_id
)
SELECT a.id AS account_id, coalesce(p.a, 0)::DOUBLE AS product_adoption
FROM crm_accounts a LEFT JOIN p ON p.account_id = a.id
