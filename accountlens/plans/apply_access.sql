-- Permitted account fields of each active user on the accounts they own.
WITH g AS (
  SELECT DISTINCT user_id AS principal, field FROM (SELECT user_id, unnest(permitted_fields) AS field FROM sales_users WHERE is_active)
  WHERE field IN ('id', 'name', 'website', 'industry', 'number_of_employees', 'annual_revenue', 'description', 'phone', 'owner_id', 'created_date', 'last_modified_date')
),
cells AS (
  SELECT owner_id AS principal, id AS account_id, field, value FROM (
    SELECT id, owner_id, CAST(id AS VARCHAR) AS c_id, CAST(name AS VARCHAR) AS c_name, CAST(website AS VARCHAR) AS c_website, CAST(industry AS VARCHAR) AS c_industry, CAST(number_of_employees AS VARCHAR) AS c_number_of_employees, CAST(annual_revenue AS VARCHAR) AS c_annual_revenue, CAST(description AS VARCHAR) AS c_description, CAST(phone AS VARCHAR) AS c_phone, CAST(owner_id AS VARCHAR) AS c_owner_id, CAST(created_date AS VARCHAR) AS c_created_date, CAST(last_modified_date AS VARCHAR) AS c_last_modified_date FROM crm_accounts
  ) UNPIVOT INCLUDE NULLS (value FOR field IN (c_id AS 'id', c_name AS 'name', c_website AS 'website', c_industry AS 'industry', c_number_of_employees AS 'number_of_employees', c_annual_revenue AS 'annual_revenue', c_description AS 'description', c_phone AS 'phone', c_owner_id AS 'owner_id', c_created_date AS 'created_date', c_last_modified_date AS 'last_modified_date'))
)
SELECT cells.principal, account_id, cells.field, value FROM cells JOIN g ON g.principal = cells.principal AND g.field = cells.field
