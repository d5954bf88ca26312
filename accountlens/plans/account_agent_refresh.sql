-- Rows of the four account action tables.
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
),
f AS (SELECT *, regexp_replace(lower(trim(domain)), '^www\.', '') AS k FROM firmographics WHERE domain IS NOT NULL),
fl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY enriched_at DESC, domain DESC) AS rn FROM f)
  WHERE rn = 1
),
ad AS (SELECT id, nullif(CASE WHEN website IS NULL OR regexp_matches(website, '^\s*$') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(lower(website), '^https?://', ''), '^www\.', ''), '[/?#:].*$', '') END, '') AS d FROM crm_accounts),
lf AS (SELECT ad.id AS account_id, fl.funding_stage, fl.employee_count FROM ad LEFT JOIN fl ON fl.k = ad.d),
ca AS (
  SELECT c.id AS contact_id, c.account_id, c.email, c.title, w.page_views_30d, u.api_calls_30d
  FROM crm_contacts c LEFT JOIN w ON w.user_email = c.email LEFT JOIN u ON u.user_email = c.email
),
cl AS (
  SELECT account_id, list(struct_pack(contact_id := contact_id, email := email, title := title,
                                      api_calls_30d := api_calls_30d, page_views_30d := page_views_30d)
                          ORDER BY contact_id) AS contacts
  FROM ca WHERE account_id IS NOT NULL GROUP BY account_id
),
briefing AS (
  SELECT s.account_id, s.account_name AS name, s.industry, s.health_score, s.segment, lf.funding_stage, lf.employee_count,
         s.page_views, s.demo_visits, round(round(s.A, 6))::INTEGER AS adoption, s.api_calls, s.last_login,
         s.open_cases, s.escalated_cases, s.open_deals, s.open_amount, coalesce(cl.contacts, []) AS contacts
  FROM segs s LEFT JOIN lf ON lf.account_id = s.account_id LEFT JOIN cl ON cl.account_id = s.account_id
),
ds AS (SELECT DISTINCT snapshot_date AS s FROM product_usage),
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
now AS (SELECT * FROM trends WHERE as_of = DATE '2026-03-31'),
ar AS (SELECT (row_number() OVER (ORDER BY escalated_cases DESC, days_since_login DESC NULLS LAST, health_score, account_id))::INTEGER AS rank,
       account_id, account_name, health_score, escalated_cases, days_since_login, adoption_falling, stale_login, web_falling
FROM (
  SELECT s.account_id, s.account_name, s.health_score, s.escalated_cases,
         date_diff('day', s.last_login, DATE '2026-03-31')::INTEGER AS days_since_login,
         n.change_adoption < 0 AS adoption_falling,
         date_diff('day', s.last_login, DATE '2026-03-31') > 14 AS stale_login,
         coalesce(n.change_web_engagement < 0, false) AS web_falling
  FROM scored s LEFT JOIN now n ON n.account_id = s.account_id
  WHERE s.health_score < 40
)
ORDER BY rank LIMIT 10),
uc AS (SELECT (row_number() OVER (ORDER BY evidence_count DESC, health_score DESC, open_amount DESC, account_id))::INTEGER AS rank,
       account_id, health_score, open_amount, high_adoption, demo_interest, advanced_pipeline, user_growth, evidence_count
FROM (
  SELECT *, (high_adoption::INTEGER + demo_interest::INTEGER + advanced_pipeline::INTEGER + user_growth::INTEGER)::INTEGER AS evidence_count
  FROM (
    SELECT s.account_id, s.health_score, s.open_amount, s.A >= 75 AS high_adoption, s.demo_visits > 0 AS demo_interest,
           coalesce(s.max_open_probability >= 65, false) AS advanced_pipeline,
           coalesce(n.change_user_count > 0, false) AS user_growth
    FROM scored s JOIN strict t ON t.account_id = s.account_id AND t.segment = 'Upsell Ready'
    LEFT JOIN now n ON n.account_id = s.account_id
  )
)
ORDER BY rank LIMIT 10),
nba AS (SELECT account_id, 'escalate' AS action, 1 AS priority FROM scored WHERE escalated_cases >= 2
UNION ALL SELECT account_id, 'business_review', 2 FROM now WHERE change_health_score < 0
UNION ALL SELECT account_id, 'propose_expansion', 3 FROM strict WHERE segment = 'Upsell Ready'
UNION ALL SELECT account_id, 'send_case_study', 4 FROM scored WHERE open_deals = 0 AND W >= 50)
SELECT 'account_briefing' AS output_name, (SELECT count(*) FROM briefing)::BIGINT AS rows
UNION ALL SELECT 'at_risk_accounts', (SELECT count(*) FROM ar)::BIGINT
UNION ALL SELECT 'upsell_candidates', (SELECT count(*) FROM uc)::BIGINT
UNION ALL SELECT 'next_best_actions', (SELECT count(*) FROM nba)::BIGINT
