-- Default probability and open flag from each opportunity's stage.
SELECT id, stage_name,
  (CASE WHEN stage_name IS NULL THEN NULL
        WHEN stage_name = 'Prospecting' THEN 10 WHEN stage_name = 'Qualification' THEN 20
        WHEN stage_name = 'Needs Analysis' THEN 30 WHEN stage_name = 'Value Proposition' THEN 50
        WHEN stage_name = 'Proposal/Price Quote' THEN 65 WHEN stage_name = 'Negotiation/Review' THEN 80
        WHEN stage_name = 'Closed Won' THEN 100 WHEN stage_name = 'Closed Lost' THEN 0
        ELSE 50 END)::INTEGER AS stage_probability,
  probability,
  coalesce((stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')), false) AS is_open
FROM crm_opportunities
