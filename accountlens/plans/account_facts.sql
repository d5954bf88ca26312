-- Per-account activity, adoption, cases and open pipeline at 2026-03-31.
WITH u AS (SELECT DISTINCT * FROM product_usage WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')),
w AS (SELECT DISTINCT * FROM web_analytics WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')),
up AS (
  SELECT c.account_id, avg(u.feature_adoption_score) AS a, sum(u.api_calls_30d) AS api, max(u.last_login_date) AS ll
  FROM crm_contacts c JOIN u ON u.user_email = c.email GROUP BY c.account_id
),
wp AS (
  SELECT c.account_id, avg(w.page_views_30d) AS v, avg(w.demo_page_visits) AS d,
         sum(w.page_views_30d) AS pv, sum(w.demo_page_visits) AS dv
  FROM crm_contacts c JOIN w ON w.user_email = c.email GROUP BY c.account_id
),
cs AS (
  SELECT account_id, count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed') AS o,
         count(*) FILTER (WHERE status = 'Escalated') AS e
  FROM crm_cases GROUP BY account_id
),
dm AS (
  SELECT account_id, avg(probability) FILTER (WHERE (stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost'))) AS m, count(*) FILTER (WHERE (stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost'))) AS od,
         coalesce(sum(amount) FILTER (WHERE (stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost'))), 0) AS oa, max(probability) FILTER (WHERE (stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost'))) AS mp
  FROM crm_opportunities GROUP BY account_id
),
comp AS (
  SELECT a.id AS account_id, a.name AS account_name, a.industry,
         coalesce(up.a, 0)::DOUBLE AS A,
         50.0::DOUBLE * least(coalesce(wp.v, 0) / 500.0::DOUBLE, 1.0::DOUBLE)
       + 50.0::DOUBLE * least(coalesce(wp.d, 0) / 3.0::DOUBLE, 1.0::DOUBLE) AS W,
         greatest(100 - 15 * coalesce(cs.o, 0) - 25 * coalesce(cs.e, 0), 0)::DOUBLE AS S,
         coalesce(dm.m, 0)::DOUBLE AS M,
         coalesce(wp.pv, 0)::BIGINT AS page_views, coalesce(wp.dv, 0)::BIGINT AS demo_visits,
         coalesce(up.api, 0)::BIGINT AS api_calls, up.ll AS last_login,
         coalesce(cs.o, 0)::BIGINT AS open_cases, coalesce(cs.e, 0)::BIGINT AS escalated_cases,
         coalesce(dm.od, 0)::BIGINT AS open_deals, coalesce(dm.oa, 0)::BIGINT AS open_amount, dm.mp AS max_open_probability
  FROM crm_accounts a
  LEFT JOIN up ON up.account_id = a.id LEFT JOIN wp ON wp.account_id = a.id
  LEFT JOIN cs ON cs.account_id = a.id LEFT JOIN dm ON dm.account_id = a.id
),
scored AS (
  SELECT *, round(round(0.4::DOUBLE * A + 0.2::DOUBLE * W + 0.2::DOUBLE * S + 0.2::DOUBLE * M, 6))::INTEGER AS health_score
  FROM comp
),
segs AS (
  SELECT *, CASE WHEN health_score < 40 THEN 'At Risk' WHEN health_score < 75 THEN 'Healthy' ELSE 'Upsell Ready' END AS segment
  FROM scored
),
strict AS (
  SELECT account_id, 'At Risk' AS segment FROM scored WHERE health_score < 40
  UNION ALL SELECT account_id, 'Healthy' FROM scored WHERE health_score >= 40 AND health_score < 75
  UNION ALL SELECT account_id, 'Upsell Ready' FROM scored WHERE health_score >= 75 AND demo_visits > 0 AND open_deals > 0
)
SELECT account_id, page_views, demo_visits, A AS adoption, api_calls, last_login, open_cases, escalated_cases, open_deals, open_amount
FROM comp
