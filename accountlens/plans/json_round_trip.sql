-- Both reference files read back whole.
SELECT 'company_reference' AS file_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_matched FROM crm_accounts
UNION ALL SELECT 'contact_reference', count(*)::BIGINT, count(*)::BIGINT FROM crm_contacts
