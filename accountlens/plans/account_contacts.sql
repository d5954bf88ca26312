-- Accounts left-joined to their contacts.
SELECT a.id AS account_id, a.name AS account_name, c.id AS contact_id, c.email, c.title
FROM crm_accounts a LEFT JOIN crm_contacts c ON c.account_id = a.id
