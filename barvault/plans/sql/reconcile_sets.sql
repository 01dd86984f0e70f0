-- Date set, provider symbols and mapping size between store, copy and mapping.
WITH sole AS (
    SELECT ts_code, any_value(name) AS name, any_value(list_date) AS ld FROM stock_listings GROUP BY ts_code HAVING count(*) = 1
), mapped AS (
    SELECT DISTINCT b.ts_code, s.ld FROM daily_bars b JOIN sole s ON s.ts_code = b.ts_code
    WHERE regexp_extract(b.ts_code, '[^.]*$') IN ('SH', 'SZ', 'BJ') AND NOT (s.name IS NULL OR regexp_replace(s.name, '^\s+|\s+$', '', 'g') = '')
      AND NOT (s.ld IS NULL OR regexp_replace(s.ld, '^\s+|\s+$', '', 'g') = '') AND CASE WHEN (CASE WHEN contains(trim(s.ld), '-') THEN regexp_full_match(trim(s.ld), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(s.ld), '[0-9]{8}') END) AND CAST(substr(replace(trim(s.ld), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(s.ld), '-', ''), '%Y%m%d') AS DATE) END IS NOT NULL AND NOT (s.ts_code IS NULL OR regexp_replace(s.ts_code, '^\s+|\s+$', '', 'g') = '')
), copy AS (
    SELECT b.ts_code, CASE WHEN (CASE WHEN contains(trim(b.trade_date), '-') THEN regexp_full_match(trim(b.trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(b.trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(b.trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(b.trade_date), '-', ''), '%Y%m%d') AS DATE) END AS trade_date, b.open, b.high, b.low, b.close, b.vol AS volume, b.amount AS turnover,
           'RAW' AS adjustment_type
    FROM daily_bars b
    WHERE b.ts_code IN (SELECT ts_code FROM mapped) AND CASE WHEN (CASE WHEN contains(trim(b.trade_date), '-') THEN regexp_full_match(trim(b.trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(b.trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(b.trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(b.trade_date), '-', ''), '%Y%m%d') AS DATE) END IS NOT NULL
      AND b.trade_date IN (SELECT trade_date FROM fetch_log WHERE trade_date IS NOT NULL)
      AND b.open IS NOT NULL AND b.high IS NOT NULL AND b.low IS NOT NULL AND b.close IS NOT NULL AND b.vol IS NOT NULL
      AND b.amount IS NOT NULL
), legacy AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars), bd AS (SELECT DISTINCT d FROM legacy WHERE d IS NOT NULL), cd AS (SELECT DISTINCT trade_date AS d FROM copy),
sym AS (SELECT DISTINCT ts_code FROM mapped), codes AS (SELECT DISTINCT ts_code FROM daily_bars),
c AS (
    SELECT (SELECT count(*) FROM bd WHERE d NOT IN (SELECT d FROM cd)) AS d_l, (SELECT count(*) FROM cd WHERE d NOT IN (SELECT d FROM bd)) AS d_r,
           (SELECT count(*) FROM sym WHERE ts_code NOT IN (SELECT ts_code FROM codes)) AS s_l,
           (SELECT count(*) FROM codes WHERE ts_code NOT IN (SELECT ts_code FROM sym)) AS s_r,
           (SELECT count(*) FROM mapped) AS n_map, (SELECT count(*) FROM codes) AS n_codes
)
SELECT 'dates_equal' AS check_name, d_l AS only_left, d_r AS only_right, d_l = 0 AND d_r = 0 AS passed FROM c
UNION ALL SELECT 'symbols_equal', s_l, s_r, s_l = 0 AND s_r = 0 FROM c
UNION ALL SELECT 'mapping_size', abs(n_map - n_codes), 0, n_map = n_codes FROM c
