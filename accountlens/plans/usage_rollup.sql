-- Per-person product summary of 2026-03-02 to 2026-03-31 from unique usage events.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM usage_events),
f AS (
  SELECT event_id, ts, event_type, api_calls, data_volume_mb, adoption_score, account_id_external, nullif(lower(trim(user_email)), '') AS p FROM e
  WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
),
g AS (SELECT * FROM f WHERE p IS NOT NULL),
agg AS (
  SELECT p, sum(api_calls) AS api, max(ts) FILTER (WHERE event_type = 'login') AS ll, sum(data_volume_mb) AS mb,
         arg_max_null(adoption_score, struct_pack(t := ts, id := event_id)) FILTER (WHERE event_type = 'score_update') AS score,
         arg_max(account_id_external, struct_pack(t := ts, id := event_id)) FILTER (WHERE account_id_external IS NOT NULL) AS ext
  FROM g GROUP BY p
)
SELECT p AS user_email, ext AS account_id_external, coalesce(api, 0)::BIGINT AS api_calls_30d,
       CAST(ll AS DATE) AS last_login_date,
       coalesce(round(round(mb / 1024.0::DOUBLE, 6), 1), 0.0)::DOUBLE AS data_volume_gb,
       score::INTEGER AS feature_adoption_score,
       (CASE WHEN ext IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY ext) END)::BIGINT AS active_users
FROM agg
