-- E-mail defects per source table, copies counted once.
SELECT 'crm_contacts' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE e IS NOT NULL AND regexp_matches(e, '^\s*$'))::BIGINT AS blank,
       count(*) FILTER (WHERE e IS NOT NULL AND e <> trim(e))::BIGINT AS padded,
       count(*) FILTER (WHERE e IS NOT NULL AND trim(e) <> lower(trim(e)))::BIGINT AS not_lower,
       count(*) FILTER (WHERE e IS NOT NULL AND lower(trim(split_part(e, '@', 1))) IN ('info', 'support'))::BIGINT AS shared,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_matches(e, '^\s*$') AND NOT regexp_matches(trim(e), '^[^@]+@[^@]+$'))::BIGINT AS malformed,
       (SELECT coalesce(sum(n), 0) FROM (SELECT nullif(lower(trim(email)), '') AS v, count(*) AS n FROM crm_contacts WHERE nullif(lower(trim(email)), '') IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS repeated
FROM (SELECT email AS e FROM crm_contacts)
UNION ALL
SELECT 'web_analytics' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE e IS NOT NULL AND regexp_matches(e, '^\s*$'))::BIGINT AS blank,
       count(*) FILTER (WHERE e IS NOT NULL AND e <> trim(e))::BIGINT AS padded,
       count(*) FILTER (WHERE e IS NOT NULL AND trim(e) <> lower(trim(e)))::BIGINT AS not_lower,
       count(*) FILTER (WHERE e IS NOT NULL AND lower(trim(split_part(e, '@', 1))) IN ('info', 'support'))::BIGINT AS shared,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_matches(e, '^\s*$') AND NOT regexp_matches(trim(e), '^[^@]+@[^@]+$'))::BIGINT AS malformed,
       (SELECT coalesce(sum(n), 0) FROM (SELECT nullif(lower(trim(user_email)), '') AS v, count(*) AS n FROM (SELECT DISTINCT * FROM web_analytics) WHERE nullif(lower(trim(user_email)), '') IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS repeated
FROM (SELECT user_email AS e FROM (SELECT DISTINCT * FROM web_analytics))
UNION ALL
SELECT 'product_usage' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE e IS NOT NULL AND regexp_matches(e, '^\s*$'))::BIGINT AS blank,
       count(*) FILTER (WHERE e IS NOT NULL AND e <> trim(e))::BIGINT AS padded,
       count(*) FILTER (WHERE e IS NOT NULL AND trim(e) <> lower(trim(e)))::BIGINT AS not_lower,
       count(*) FILTER (WHERE e IS NOT NULL AND lower(trim(split_part(e, '@', 1))) IN ('info', 'support'))::BIGINT AS shared,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_matches(e, '^\s*$') AND NOT regexp_matches(trim(e), '^[^@]+@[^@]+$'))::BIGINT AS malformed,
       (SELECT coalesce(sum(n), 0) FROM (SELECT nullif(lower(trim(user_email)), '') AS v, count(*) AS n FROM (SELECT DISTINCT * FROM product_usage) WHERE nullif(lower(trim(user_email)), '') IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS repeated
FROM (SELECT user_email AS e FROM (SELECT DISTINCT * FROM product_usage))
UNION ALL
SELECT 'web_events' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE e IS NOT NULL AND regexp_matches(e, '^\s*$'))::BIGINT AS blank,
       count(*) FILTER (WHERE e IS NOT NULL AND e <> trim(e))::BIGINT AS padded,
       count(*) FILTER (WHERE e IS NOT NULL AND trim(e) <> lower(trim(e)))::BIGINT AS not_lower,
       count(*) FILTER (WHERE e IS NOT NULL AND lower(trim(split_part(e, '@', 1))) IN ('info', 'support'))::BIGINT AS shared,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_matches(e, '^\s*$') AND NOT regexp_matches(trim(e), '^[^@]+@[^@]+$'))::BIGINT AS malformed,
       (SELECT coalesce(sum(n), 0) FROM (SELECT nullif(lower(trim(user_email)), '') AS v, count(*) AS n FROM (SELECT DISTINCT ON (event_id) * FROM web_events) WHERE nullif(lower(trim(user_email)), '') IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS repeated
FROM (SELECT user_email AS e FROM (SELECT DISTINCT ON (event_id) * FROM web_events))
UNION ALL
SELECT 'usage_events' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE e IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE e IS NOT NULL AND regexp_matches(e, '^\s*$'))::BIGINT AS blank,
       count(*) FILTER (WHERE e IS NOT NULL AND e <> trim(e))::BIGINT AS padded,
       count(*) FILTER (WHERE e IS NOT NULL AND trim(e) <> lower(trim(e)))::BIGINT AS not_lower,
       count(*) FILTER (WHERE e IS NOT NULL AND lower(trim(split_part(e, '@', 1))) IN ('info', 'support'))::BIGINT AS shared,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT regexp_matches(e, '^\s*$') AND NOT regexp_matches(trim(e), '^[^@]+@[^@]+$'))::BIGINT AS malformed,
       (SELECT coalesce(sum(n), 0) FROM (SELECT nullif(lower(trim(user_email)), '') AS v, count(*) AS n FROM (SELECT DISTINCT ON (event_id) * FROM usage_events) WHERE nullif(lower(trim(user_email)), '') IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS repeated
FROM (SELECT user_email AS e FROM (SELECT DISTINCT ON (event_id) * FROM usage_events))
