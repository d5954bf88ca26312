-- Each distinct usage row with its company's row count in the same load.
WITH r AS (SELECT DISTINCT * FROM product_usage)
SELECT user_email, company_domain, snapshot_date,
       (count(*) OVER (PARTITION BY company_domain, snapshot_date))::BIGINT AS user_count
FROM r
