-- Department and technical flag from each contact's title.
SELECT id, title,
  CASE WHEN title IN ('CTO', 'VP of Engineering', 'Solutions Architect') THEN 'Engineering'
       WHEN title IN ('Head of Data', 'Director of Analytics', 'Data Engineer', 'Chief Data Officer') THEN 'Data'
       WHEN title = 'VP of Sales' THEN 'Sales'
       WHEN title = 'Head of Customer Success' THEN 'Customer Success'
       WHEN title = 'Director of Product' THEN 'Product'
       WHEN title = 'IT Director' THEN 'IT'
       ELSE 'General' END AS derived_department,
  coalesce(title IN ('CTO', 'VP of Engineering', 'Solutions Architect', 'Head of Data', 'Data Engineer', 'IT Director'), false) AS is_technical
FROM crm_contacts
