-- Records with a null or unknown account, and cases naming an unknown contact.
SELECT 'crm_contacts' AS table_name, id AS record_id, 'null_account' AS problem FROM crm_contacts WHERE account_id IS NULL
UNION ALL SELECT 'crm_contacts', id, 'unknown_account' FROM crm_contacts
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM crm_accounts)
UNION ALL SELECT 'crm_opportunities', id, 'null_account' FROM crm_opportunities WHERE account_id IS NULL
UNION ALL SELECT 'crm_opportunities', id, 'unknown_account' FROM crm_opportunities
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM crm_accounts)
UNION ALL SELECT 'crm_cases', id, 'null_account' FROM crm_cases WHERE account_id IS NULL
UNION ALL SELECT 'crm_cases', id, 'unknown_account' FROM crm_cases
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM crm_accounts)
UNION ALL SELECT 'crm_cases', id, 'unknown_contact' FROM crm_cases
  WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT id FROM crm_contacts)
