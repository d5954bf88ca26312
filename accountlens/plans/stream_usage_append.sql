-- One row per distinct usage event id.
SELECT DISTINCT ON (event_id) * FROM usage_events
