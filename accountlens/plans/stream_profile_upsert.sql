-- Current account profiles after the whole change feed.
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY modstamp DESC, change_id DESC) AS rn FROM account_updates)
  WHERE rn = 1
)
SELECT account_id, name, website, industry, number_of_employees, annual_revenue, owner_id, modstamp, change_id
FROM w WHERE op <> 'DELETE'
