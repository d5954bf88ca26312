-- Rows per feed and rule broken; every rule listed.
SELECT 'web_events' AS feed, 'received_before_event' AS reason, count(*) FILTER (WHERE coalesce(received_at < ts, false))::BIGINT AS rows FROM web_events
UNION ALL SELECT 'web_events' AS feed, 'outside_span' AS reason, count(*) FILTER (WHERE coalesce(ts < TIMESTAMP '2026-01-01 00:00:00' OR ts >= TIMESTAMP '2026-04-01 00:00:00', false))::BIGINT AS rows FROM web_events
UNION ALL SELECT 'web_events' AS feed, 'bad_type' AS reason, count(*) FILTER (WHERE coalesce(NOT coalesce(page_type IN ('home', 'pricing', 'product', 'docs', 'blog', 'demo', 'careers', 'support'), false), false))::BIGINT AS rows FROM web_events
UNION ALL SELECT 'web_events' AS feed, 'missing_measure' AS reason, count(*) FILTER (WHERE coalesce(false, false))::BIGINT AS rows FROM web_events
UNION ALL SELECT 'web_events' AS feed, 'bad_email' AS reason, count(*) FILTER (WHERE coalesce(user_email IS NOT NULL AND NOT regexp_matches(trim(user_email), '^[^@]*@[^@]*$'), false))::BIGINT AS rows FROM web_events
UNION ALL SELECT 'usage_events' AS feed, 'received_before_event' AS reason, count(*) FILTER (WHERE coalesce(received_at < ts, false))::BIGINT AS rows FROM usage_events
UNION ALL SELECT 'usage_events' AS feed, 'outside_span' AS reason, count(*) FILTER (WHERE coalesce(ts < TIMESTAMP '2026-01-01 00:00:00' OR ts >= TIMESTAMP '2026-04-01 00:00:00', false))::BIGINT AS rows FROM usage_events
UNION ALL SELECT 'usage_events' AS feed, 'bad_type' AS reason, count(*) FILTER (WHERE coalesce(NOT coalesce(event_type IN ('login', 'api_call', 'feature_use', 'export', 'score_update'), false), false))::BIGINT AS rows FROM usage_events
UNION ALL SELECT 'usage_events' AS feed, 'missing_measure' AS reason, count(*) FILTER (WHERE coalesce((event_type = 'api_call' AND api_calls IS NULL) OR (event_type = 'score_update' AND adoption_score IS NULL) OR (adoption_score IS NOT NULL AND (adoption_score < 0 OR adoption_score > 100)), false))::BIGINT AS rows FROM usage_events
UNION ALL SELECT 'usage_events' AS feed, 'bad_email' AS reason, count(*) FILTER (WHERE coalesce(user_email IS NOT NULL AND NOT regexp_matches(trim(user_email), '^[^@]*@[^@]*$'), false))::BIGINT AS rows FROM usage_events
