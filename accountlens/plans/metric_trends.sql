-- Per account and usage load date: metrics, previous values and changes.
WITH ds AS (SELECT DISTINCT snapshot_date AS s FROM product_usage),
wsd AS (SELECT ds.s, (SELECT max(snapshot_date) FROM web_analytics WHERE snapshot_date <= ds.s) AS ws FROM ds),
ua AS (SELECT DISTINCT * FROM product_usage),
wa AS (SELECT DISTINCT * FROM web_analytics),
tup AS (
  SELECT c.account_id, ua.snapshot_date AS s, avg(ua.feature_adoption_score) AS a, count(*) AS n
  FROM crm_contacts c JOIN ua ON ua.user_email = c.email GROUP BY 1, 2
),
twp AS (
  SELECT c.account_id, wsd.s, avg(wa.page_views_30d) AS v, avg(wa.demo_page_visits) AS d
  FROM wsd JOIN wa ON wa.snapshot_date = wsd.ws JOIN crm_contacts c ON c.email = wa.user_email GROUP BY 1, 2
),
tcs AS (
  SELECT account_id, count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed') AS o,
         count(*) FILTER (WHERE status = 'Escalated') AS e
  FROM crm_cases GROUP BY account_id
),
tdm AS (SELECT account_id, avg(probability) FILTER (WHERE (stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost'))) AS m FROM crm_opportunities GROUP BY account_id),
tcomp AS (
  SELECT a.id AS account_id, ds.s AS as_of,
         coalesce(tup.a, 0)::DOUBLE AS A,
         50.0::DOUBLE * least(coalesce(twp.v, 0) / 500.0::DOUBLE, 1.0::DOUBLE)
       + 50.0::DOUBLE * least(coalesce(twp.d, 0) / 3.0::DOUBLE, 1.0::DOUBLE) AS W,
         greatest(100 - 15 * coalesce(tcs.o, 0) - 25 * coalesce(tcs.e, 0), 0)::DOUBLE AS S,
         coalesce(tdm.m, 0)::DOUBLE AS M, coalesce(tup.n, 0)::BIGINT AS user_count
  FROM crm_accounts a CROSS JOIN ds
  LEFT JOIN tup ON tup.account_id = a.id AND tup.s = ds.s
  LEFT JOIN twp ON twp.account_id = a.id AND twp.s = ds.s
  LEFT JOIN tcs ON tcs.account_id = a.id LEFT JOIN tdm ON tdm.account_id = a.id
),
tbase AS (
  SELECT account_id, as_of, A AS adoption, W AS web_engagement,
         round(round(0.4::DOUBLE * A + 0.2::DOUBLE * W + 0.2::DOUBLE * S + 0.2::DOUBLE * M, 6))::INTEGER AS health_score,
         user_count
  FROM tcomp
),
trends AS (
  SELECT account_id, as_of, adoption, web_engagement, health_score, user_count,
         lag(adoption) OVER tw AS prev_adoption, lag(web_engagement) OVER tw AS prev_web_engagement,
         lag(health_score) OVER tw AS prev_health_score, lag(user_count) OVER tw AS prev_user_count,
         adoption - lag(adoption) OVER tw AS change_adoption,
         web_engagement - lag(web_engagement) OVER tw AS change_web_engagement,
         (health_score - lag(health_score) OVER tw)::INTEGER AS change_health_score,
         (user_count - lag(user_count) OVER tw)::BIGINT AS change_user_count
  FROM tbase WINDOW tw AS (PARTITION BY account_id ORDER BY as_of)
),
now AS (SELECT * FROM trends WHERE as_of = DATE '2026-03-31')
SELECT account_id, as_of, adoption, web_engagement, health_score, user_count, prev_adoption, prev_web_engagement,
       prev_health_score, prev_user_count, change_adoption, change_web_engagement, change_health_score, change_user_count
FROM trends
