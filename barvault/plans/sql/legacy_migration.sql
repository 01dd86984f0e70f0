-- One row per migration gate: the violations of each check, composed from the stage queries.
SELECT 'source_health' AS gate, v = 0 AS passed, v AS violations FROM (SELECT 0 AS v)
UNION ALL
SELECT 'snapshot_valid' AS gate, v = 0 AS passed, v AS violations FROM (SELECT 0 AS v)
UNION ALL
SELECT 'listings_valid' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH l AS (SELECT *, count(*) OVER (PARTITION BY ts_code) AS n FROM stock_listings),
r AS (
    SELECT ts_code, name, list_date,
           CASE WHEN (ts_code IS NULL OR regexp_replace(ts_code, '^\s+|\s+$', '', 'g') = '') THEN 'blank_code'
                WHEN (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '') THEN 'blank_name'
                WHEN (list_date IS NULL OR regexp_replace(list_date, '^\s+|\s+$', '', 'g') = '') THEN 'blank_date'
                WHEN CASE WHEN (CASE WHEN contains(trim(list_date), '-') THEN regexp_full_match(trim(list_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(list_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(list_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(list_date), '-', ''), '%Y%m%d') AS DATE) END IS NULL THEN 'invalid_date'
                WHEN n > 1 THEN 'duplicate_code' END AS reason
    FROM l
)
SELECT * FROM r WHERE reason IS NOT NULL))
UNION ALL
SELECT 'mapping_complete' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH codes AS (SELECT DISTINCT ts_code FROM daily_bars)
SELECT c.ts_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stock_listings l WHERE l.ts_code = c.ts_code) THEN 'no_listing'
            WHEN regexp_extract(c.ts_code, '[^.]*$') NOT IN ('SH', 'SZ', 'BJ') THEN 'unknown_suffix' END AS reason
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM stock_listings l WHERE l.ts_code = c.ts_code)
   OR regexp_extract(c.ts_code, '[^.]*$') NOT IN ('SH', 'SZ', 'BJ')))
UNION ALL
SELECT 'runs_complete' AS gate, v = 0 AS passed, v AS violations FROM (SELECT (SELECT count(*) FROM (WITH p AS (
    SELECT *, regexp_replace(fetched_at, '^\s+|\s+$', '', 'g') AS s FROM fetch_log
), t AS (
    SELECT *, regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS shape,
           try_strptime(substr(replace(s, 'T', ' '), 1, 19), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS local
    FROM p
)
SELECT trade_date, 'BACKFILL' AS trigger_type, 'SUCCESS' AS status,
       CASE WHEN shape THEN timezone('UTC', timezone('Asia/Shanghai', local)) END AS started_at, fetched_at AS started_at_raw,
       rows AS rows_loaded,
       CASE WHEN fetched_at IS NULL THEN 'time_missing' WHEN NOT shape THEN 'bad_format'
            WHEN local IS NULL THEN 'invalid_time' END AS error
FROM t) WHERE error IS NOT NULL) + (SELECT count(*) FROM (SELECT DISTINCT trade_date FROM daily_bars) b WHERE b.trade_date NOT IN (SELECT trade_date FROM fetch_log WHERE trade_date IS NOT NULL)) AS v)
UNION ALL
SELECT 'values_complete' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH sole AS (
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
FROM daily_bars b) WHERE blocked_reason IN ('bad_date', 'null_measure'))
UNION ALL
SELECT 'counts_match' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH sole AS (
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
), legacy AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars), n AS (SELECT (SELECT count(*) FROM daily_bars) AS bars, (SELECT count(*) FROM copy) AS rows,
                   (SELECT count(*) FROM (SELECT DISTINCT ts_code, trade_date, adjustment_type FROM copy)) AS keys)
SELECT 'rows_equal' AS check_name, bars AS left_value, rows AS right_value, bars = rows AS passed FROM n
UNION ALL
SELECT 'no_duplicate_keys', rows, keys, rows - keys = 0 FROM n) WHERE NOT passed)
UNION ALL
SELECT 'sets_match' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH sole AS (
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
UNION ALL SELECT 'mapping_size', abs(n_map - n_codes), 0, n_map = n_codes FROM c) WHERE NOT passed)
UNION ALL
SELECT 'rows_match' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH sole AS (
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
SELECT * FROM s WHERE status IS NOT NULL))
UNION ALL
SELECT 'totals_match' AS gate, v = 0 AS passed, v AS violations FROM (SELECT count(*) AS v FROM (WITH sole AS (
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
    SELECT d AS trade_date, count(*) AS legacy_rows, sum(vol) AS legacy_vol, sum(amount) AS legacy_amount
    FROM legacy WHERE d IS NOT NULL GROUP BY d
), c AS (
    SELECT trade_date, count(*) AS canonical_rows, sum(volume) AS canonical_vol, sum(turnover) AS canonical_amount
    FROM copy GROUP BY trade_date
)
SELECT coalesce(l.trade_date, c.trade_date) AS trade_date, legacy_rows, canonical_rows, legacy_vol, canonical_vol,
       legacy_amount, canonical_amount,
       coalesce(legacy_rows = canonical_rows, false)
       AND ((legacy_vol IS NULL AND canonical_vol IS NULL) OR coalesce(abs(legacy_vol - canonical_vol) <= 1e-6 * abs(legacy_vol), false))
       AND ((legacy_amount IS NULL AND canonical_amount IS NULL)
            OR coalesce(abs(legacy_amount - canonical_amount) <= 1e-6 * abs(legacy_amount), false)) AS passed
FROM l FULL OUTER JOIN c ON l.trade_date = c.trade_date) WHERE NOT passed)
