-- Contacts eligible for the web and the product source by title.
SELECT 'web' AS source, id, account_id, title, email FROM crm_contacts
WHERE title IS NULL OR title NOT IN ('VP of Sales', 'Head of Customer Success')
UNION ALL
SELECT 'product', id, account_id, title, email FROM crm_contacts
WHERE title IS NULL OR title NOT IN ('VP of Sales', 'Head of Customer Success', 'Director of Product')
