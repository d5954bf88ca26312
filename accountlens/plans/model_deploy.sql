-- On an empty catalog every model table is created.
SELECT * FROM (VALUES ('account', 'created'), ('individual', 'created'), ('sales_order', 'created'),
  ('support_case', 'created'), ('web_engagement', 'created'), ('product_telemetry', 'created'),
  ('firmographic', 'created')) AS t(model, outcome)
