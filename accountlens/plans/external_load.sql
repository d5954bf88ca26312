-- Rows read and written per landed raw table.
SELECT 'web_analytics' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM web_analytics
UNION ALL SELECT 'product_usage' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM product_usage
UNION ALL SELECT 'firmographics' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM firmographics
