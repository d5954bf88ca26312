-- One row per distinct web event id.
SELECT DISTINCT ON (event_id) * FROM web_events
