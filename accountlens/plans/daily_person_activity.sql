-- Per person and UTC day, activity partials from both unique event feeds.
WITH w AS (SELECT DISTINCT ON (event_id) event_id, nullif(lower(trim(user_email)), '') AS p, ts, page_type FROM web_events),
u AS (SELECT DISTINCT ON (event_id) event_id, nullif(lower(trim(user_email)), '') AS p, ts, event_type, api_calls FROM usage_events),
x AS (
  SELECT p, CAST(ts AS DATE) AS day, ts, 1 AS pv, (page_type = 'product')::INTEGER AS pp, (page_type = 'demo')::INTEGER AS dv,
         0 AS api, 0 AS lg
  FROM w WHERE p IS NOT NULL
  UNION ALL
  SELECT p, CAST(ts AS DATE), ts, 0, 0, 0, coalesce(api_calls, 0), (event_type = 'login')::INTEGER
  FROM u WHERE p IS NOT NULL
),
daily AS (
  SELECT p AS user_email, day, sum(pv)::BIGINT AS page_views, sum(pp)::BIGINT AS product_pages, sum(dv)::BIGINT AS demo_visits,
         sum(api)::BIGINT AS api_calls, sum(lg)::BIGINT AS logins, max(ts) AS last_ts
  FROM x GROUP BY p, day
)
SELECT * FROM daily
