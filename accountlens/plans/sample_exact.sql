-- The first 18 accounts in order of their seed-42 hash unit, then id.
SELECT id AS account_id, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) / 4294967296.0 AS u
FROM crm_accounts ORDER BY u, id LIMIT 18
