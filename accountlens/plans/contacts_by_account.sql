-- Sorted contact ids per account with at least one contact.
SELECT a.id AS account_id, list_sort(list(c.id)) AS contact_ids, count(*)::BIGINT AS n_contacts
FROM crm_accounts a JOIN crm_contacts c ON c.account_id = a.id
GROUP BY a.id
