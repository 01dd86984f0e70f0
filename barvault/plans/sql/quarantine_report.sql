-- Rejected input rows across replies, reports, exports and listings, each as often as it came in.
SELECT 'bar_replies' AS table_name, [CAST(reply_id AS VARCHAR)] AS row_key, 'failed_reply' AS reason FROM bar_replies WHERE code IS DISTINCT FROM 0 OR data IS NULL
UNION ALL
SELECT 'factor_replies', [CAST(reply_id AS VARCHAR)], 'failed_reply' FROM factor_replies WHERE code IS DISTINCT FROM 0 OR data IS NULL
UNION ALL
SELECT 'event_reports', [CAST(report_id AS VARCHAR)],
       CASE WHEN event_timezone IN (SELECT name FROM pg_timezone_names()) THEN 'bad_time' ELSE 'unknown_zone' END
FROM event_reports
WHERE event_time IS NOT NULL AND (coalesce(event_timezone, '') NOT IN (SELECT name FROM pg_timezone_names())
      OR try_strptime(regexp_extract(trim(event_time), '^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1).replace('T', ' '), '%Y-%m-%d %H:%M') IS NULL)
UNION ALL
SELECT 'broker_positions', [account_name, ts_code, as_of_date], 'bad_date' FROM broker_positions
WHERE as_of_date IS NULL OR NOT regexp_full_match(trim(as_of_date), '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(replace(trim(as_of_date), '-', ''), '%Y%m%d') IS NULL
UNION ALL
SELECT 'stock_listings', [ts_code], reason FROM {validate_listings}
