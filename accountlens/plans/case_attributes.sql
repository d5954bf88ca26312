-- Open and escalated flags of each case.
SELECT id, account_id, status,
  coalesce(status IS NOT NULL AND status <> 'Closed', false) AS is_open,
  coalesce(status = 'Escalated', false) AS is_escalated
FROM crm_cases
