-- Each legacy bar in canonical form with the first reason that blocks its copy.
WITH sole AS (
    SELECT ts_code, any_value(name) AS name, any_value(list_date) AS ld FROM stock_listings GROUP BY ts_code HAVING count(*) = 1
), mapped AS (
    SELECT DISTINCT b.ts_code FROM daily_bars b JOIN sole s ON s.ts_code = b.ts_code
    WHERE regexp_extract(b.ts_code, '[^.]*$') IN ('SH', 'SZ', 'BJ') AND NOT (s.name IS NULL OR regexp_replace(s.name, '^\s+|\s+$', '', 'g') = '')
      AND NOT (s.ld IS NULL OR regexp_replace(s.ld, '^\s+|\s+$', '', 'g') = '') AND CASE WHEN (CASE WHEN contains(trim(s.ld), '-') THEN regexp_full_match(trim(s.ld), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(s.ld), '[0-9]{8}') END) AND CAST(substr(replace(trim(s.ld), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(s.ld), '-', ''), '%Y%m%d') AS DATE) END IS NOT NULL AND NOT (s.ts_code IS NULL OR regexp_replace(s.ts_code, '^\s+|\s+$', '', 'g') = '')
)
SELECT b.ts_code, b.trade_date AS trade_date_raw, CASE WHEN (CASE WHEN contains(trim(b.trade_date), '-') THEN regexp_full_match(trim(b.trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(b.trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(b.trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(b.trade_date), '-', ''), '%Y%m%d') AS DATE) END AS trade_date, b.open, b.high, b.low, b.close,
       b.vol AS volume, 'LOTS' AS volume_unit, b.amount AS turnover, 'THOUSAND_CNY' AS turnover_unit,
       'CNY' AS currency_code, 'RAW' AS adjustment_type,
       CASE WHEN b.ts_code NOT IN (SELECT ts_code FROM mapped) THEN 'unmapped'
            WHEN CASE WHEN (CASE WHEN contains(trim(b.trade_date), '-') THEN regexp_full_match(trim(b.trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(b.trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(b.trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(b.trade_date), '-', ''), '%Y%m%d') AS DATE) END IS NULL THEN 'bad_date'
            WHEN b.trade_date NOT IN (SELECT trade_date FROM fetch_log WHERE trade_date IS NOT NULL) THEN 'no_run'
            WHEN b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL OR b.vol IS NULL
                 OR b.amount IS NULL THEN 'null_measure' END AS blocked_reason
FROM daily_bars b
