-- Half of the VP of Engineering contacts by seed-99 hash unit, every other contact.
SELECT id, title, CAST('0x' || substr(md5('99:' || id), 1, 8) AS BIGINT) / 4294967296.0 AS u
FROM crm_contacts
WHERE title IS DISTINCT FROM 'VP of Engineering' OR CAST('0x' || substr(md5('99:' || id), 1, 8) AS BIGINT) / 4294967296.0 < 0.5
