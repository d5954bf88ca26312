-- Latest enrichment per normalised domain with the tag list split.
WITH f AS (SELECT *, regexp_replace(lower(trim(domain)), '^www\.', '') AS k FROM firmographics WHERE domain IS NOT NULL),
fl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY enriched_at DESC, domain DESC) AS rn FROM f)
  WHERE rn = 1
)
SELECT k AS domain, company_name, employee_count, annual_revenue_estimate, funding_stage,
  CASE WHEN tech_stack_tags IS NULL THEN NULL
       ELSE list_filter(list_transform(string_split(tech_stack_tags, ','), lambda x: trim(x)), lambda x: x <> '') END AS tech_tags,
  enriched_at
FROM fl
