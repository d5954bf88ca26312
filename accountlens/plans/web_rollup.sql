-- Per-person web summary of 2026-03-02 to 2026-03-31 from unique page-view events.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events),
f AS (
  SELECT event_id, ts, page_type, session_id, duration_seconds, nullif(lower(trim(user_email)), '') AS p FROM e
  WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
),
g AS (SELECT * FROM f WHERE p IS NOT NULL),
s AS (SELECT p, session_id, sum(duration_seconds)::DOUBLE AS secs FROM g GROUP BY p, session_id),
sm AS (SELECT p, avg(secs / 60.0::DOUBLE) AS m FROM s GROUP BY p)
SELECT g.p AS user_email, string_split(g.p, '@')[-1] AS company_domain,
       count(*)::BIGINT AS page_views_30d,
       count(*) FILTER (WHERE page_type = 'product')::BIGINT AS product_pages_viewed,
       count(*) FILTER (WHERE page_type = 'demo')::BIGINT AS demo_page_visits,
       round(round(max(sm.m), 6), 1) AS avg_session_minutes,
       CAST(max(g.ts) AS DATE) AS last_visit_date
FROM g LEFT JOIN sm ON sm.p = g.p
GROUP BY g.p
