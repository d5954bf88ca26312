-- Score-only segments, first rule wins.
WITH u AS (
  SELECT DISTINCT * FROM product_usage
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_usage WHERE snapshot_date <= DATE '2026-03-31')
),
w AS (
  SELECT DISTINCT * FROM web_analytics
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= DATE '2026-03-31')
),
up AS (
  SELECT c.account_id, avg(u.feature_adoption_score) AS a
  FROM crm_contacts c JOIN u ON u.user_email = c.email GROUP BY c.account_id
),
wp AS (
  SELECT c.account_id, avg(w.page_views_30d) AS v, avg(w.demo_page_visits) AS d, sum(w.demo_page_visits) AS demo_sum
  FROM crm_contacts c JOIN w ON w.user_email = c.email GROUP BY c.account_id
),
cs AS (
  SELECT account_id,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed') AS o,
         count(*) FILTER (WHERE status = 'Escalated') AS e
  FROM crm_cases GROUP BY account_id
),
dm AS (
  SELECT account_id,
         avg(probability) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')) AS m,
         count(*) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')) AS open_deals,
         count(*) AS total_deals
  FROM crm_opportunities GROUP BY account_id
),
cc AS (SELECT account_id, count(*) AS n FROM crm_contacts GROUP BY account_id),
comp AS (
  SELECT a.id AS account_id, a.name AS account_name, a.industry,
         coalesce(up.a, 0)::DOUBLE AS A,
         50.0::DOUBLE * least(coalesce(wp.v, 0) / 500.0::DOUBLE, 1.0::DOUBLE)
       + 50.0::DOUBLE * least(coalesce(wp.d, 0) / 3.0::DOUBLE, 1.0::DOUBLE) AS W,
         greatest(100 - 15 * coalesce(cs.o, 0) - 25 * coalesce(cs.e, 0), 0)::DOUBLE AS S,
         greatest(100 - (15 * coalesce(cs.o, 0) + 25 * coalesce(cs.e, 0))
                        * greatest(coalesce(cc.n, 0), 1) * greatest(coalesce(dm.total_deals, 0), 1), 0)::DOUBLE AS S_compat,
         coalesce(dm.m, 0)::DOUBLE AS M,
         coalesce(wp.demo_sum, 0) AS demo_visits,
         coalesce(dm.open_deals, 0) AS open_deals
  FROM crm_accounts a
  LEFT JOIN up ON up.account_id = a.id
  LEFT JOIN wp ON wp.account_id = a.id
  LEFT JOIN cs ON cs.account_id = a.id
  LEFT JOIN dm ON dm.account_id = a.id
  LEFT JOIN cc ON cc.account_id = a.id
),
scored AS (
  SELECT account_id, account_name, industry,
         round(round(A, 6))::INTEGER AS product_adoption,
         round(round(W, 6))::INTEGER AS web_engagement,
         S::INTEGER AS support_health,
         round(round(M, 6))::INTEGER AS deal_momentum,
         round(round(0.4::DOUBLE * A + 0.2::DOUBLE * W + 0.2::DOUBLE * S + 0.2::DOUBLE * M, 6))::INTEGER AS health_score,
         demo_visits, open_deals
  FROM comp
)
SELECT account_id, health_score,
  CASE WHEN health_score < 40 THEN 'At Risk' WHEN health_score < 75 THEN 'Healthy' WHEN health_score IS NOT NULL THEN 'Upsell Ready' END AS segment
FROM scored
