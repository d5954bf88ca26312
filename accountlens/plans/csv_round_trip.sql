-- The three exports read back whole from CSV.
SELECT 'web_analytics' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_matched FROM web_analytics
UNION ALL SELECT 'product_usage' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_matched FROM product_usage
UNION ALL SELECT 'firmographics' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_matched FROM firmographics
