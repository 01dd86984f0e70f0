-- Missing bars of mapped codes on open days of their exchange within the store's span.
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
), legacy AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars), span AS (SELECT min(d) AS lo, max(d) AS hi FROM legacy),
opens AS (
    SELECT DISTINCT exchange, CASE WHEN (CASE WHEN contains(trim(cal_date), '-') THEN regexp_full_match(trim(cal_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(cal_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(cal_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(cal_date), '-', ''), '%Y%m%d') AS DATE) END AS gap_date FROM trade_calendar WHERE is_open = 1
), coded AS (
    SELECT ts_code, CASE WHEN (CASE WHEN contains(trim(ld), '-') THEN regexp_full_match(trim(ld), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(ld), '[0-9]{8}') END) AND CAST(substr(replace(trim(ld), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(ld), '-', ''), '%Y%m%d') AS DATE) END AS list_date,
           CASE regexp_extract(ts_code, '[^.]*$') WHEN 'SH' THEN 'SSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BSE' END AS exchange
    FROM mapped
), expected AS (
    SELECT c.ts_code, o.gap_date FROM coded c JOIN opens o USING (exchange), span
    WHERE o.gap_date BETWEEN span.lo AND span.hi AND (c.list_date IS NULL OR o.gap_date >= c.list_date)
), gaps AS (
    SELECT e.ts_code, e.gap_date, 'OPEN' AS status FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM legacy l WHERE l.ts_code = e.ts_code AND l.d = e.gap_date)
)
SELECT * FROM gaps
