-- Per feed and event day: unique events, late ones, redeliveries and the longest delay.
SELECT 'web_events' AS feed, CAST(ts AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(ra) - epoch_us(ts) > 86400000000)::BIGINT AS late,
       sum(copies - 1)::BIGINT AS redelivered,
       max((epoch_us(ra) - epoch_us(ts)) // 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT event_id, count(*) AS copies, any_value(ts) AS ts, any_value(received_at) AS ra FROM web_events GROUP BY event_id)
GROUP BY 2
UNION ALL
SELECT 'usage_events' AS feed, CAST(ts AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(ra) - epoch_us(ts) > 86400000000)::BIGINT AS late,
       sum(copies - 1)::BIGINT AS redelivered,
       max((epoch_us(ra) - epoch_us(ts)) // 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT event_id, count(*) AS copies, any_value(ts) AS ts, any_value(received_at) AS ra FROM usage_events GROUP BY event_id)
GROUP BY 2
