-- Business keys held by more than one row (keys containing NULL never collide).
WITH k AS (
    SELECT 'bars_key' AS check_name, [ts_code, strftime(CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END, '%Y-%m-%d')] AS key_values,
           ts_code IS NOT NULL AND CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END IS NOT NULL AS ok FROM daily_bars
    UNION ALL SELECT 'listing_code', [ts_code], ts_code IS NOT NULL FROM stock_listings
    UNION ALL SELECT 'analysis_version', [CAST(report_id AS VARCHAR), CAST(thesis_id AS VARCHAR), model_provider, model_id,
                                          prompt_version, analysis_version],
           report_id IS NOT NULL AND thesis_id IS NOT NULL AND model_provider IS NOT NULL AND model_id IS NOT NULL
           AND prompt_version IS NOT NULL AND analysis_version IS NOT NULL FROM model_outputs
    UNION ALL SELECT 'analysis_uid', [analysis_uid], analysis_uid IS NOT NULL FROM model_outputs
    UNION ALL SELECT 'calendar_day', [exchange, cal_date], exchange IS NOT NULL AND cal_date IS NOT NULL FROM trade_calendar
)
SELECT check_name, key_values, count(*) AS n FROM k WHERE ok GROUP BY check_name, key_values HAVING count(*) > 1
