-- Keys that differ between the legacy store and the canonical copy.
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
), legacy AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars), l AS (
    SELECT ts_code, d AS trade_date, count(*) AS l_n, any_value(open) AS l_open, any_value(high) AS l_high, any_value(low) AS l_low, any_value(close) AS l_close, any_value(vol) AS l_vol, any_value(amount) AS l_amount
    FROM legacy WHERE d IS NOT NULL GROUP BY ts_code, d
), c AS (
    SELECT ts_code, trade_date, count(*) AS c_n, any_value(open) AS c_open, any_value(high) AS c_high, any_value(low) AS c_low, any_value(close) AS c_close, any_value(volume) AS c_volume, any_value(turnover) AS c_turnover
    FROM copy GROUP BY ts_code, trade_date
), j AS (
    SELECT coalesce(l.ts_code, c.ts_code) AS ts_code, coalesce(l.trade_date, c.trade_date) AS trade_date, l.*, c.*
    FROM l FULL OUTER JOIN c ON l.ts_code = c.ts_code AND l.trade_date = c.trade_date
), s AS (
    SELECT ts_code, trade_date,
           CASE WHEN c_n IS NULL THEN 'missing' WHEN l_n IS NULL THEN 'extra' WHEN l_n > 1 THEN 'duplicate'
                WHEN (l_open IS DISTINCT FROM c_open AND NOT (l_open IS NOT NULL AND c_open IS NULL)) OR (l_high IS DISTINCT FROM c_high AND NOT (l_high IS NOT NULL AND c_high IS NULL)) OR (l_low IS DISTINCT FROM c_low AND NOT (l_low IS NOT NULL AND c_low IS NULL)) OR (l_close IS DISTINCT FROM c_close AND NOT (l_close IS NOT NULL AND c_close IS NULL)) OR (l_vol IS DISTINCT FROM c_volume AND NOT (l_vol IS NOT NULL AND c_volume IS NULL)) OR (l_amount IS DISTINCT FROM c_turnover AND NOT (l_amount IS NOT NULL AND c_turnover IS NULL)) THEN 'changed' WHEN (l_open IS NOT NULL AND c_open IS NULL) OR (l_high IS NOT NULL AND c_high IS NULL) OR (l_low IS NOT NULL AND c_low IS NULL) OR (l_close IS NOT NULL AND c_close IS NULL) OR (l_vol IS NOT NULL AND c_volume IS NULL) OR (l_amount IS NOT NULL AND c_turnover IS NULL) THEN 'newly_null' END AS status
    FROM j
)
SELECT * FROM s WHERE status IS NOT NULL
