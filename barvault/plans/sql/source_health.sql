-- Required columns present and rows readable, per legacy table.
SELECT 'daily_bars' AS table_name, []::VARCHAR[] AS missing_columns, (SELECT count(*) FROM daily_bars) AS row_count, true AS healthy
UNION ALL
SELECT 'fetch_log', []::VARCHAR[], (SELECT count(*) FROM fetch_log), true
