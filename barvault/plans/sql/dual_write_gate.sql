-- Readiness to retire the legacy feed from the compared days and open gaps.
WITH ok AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id) AS dup FROM bar_replies
                   WHERE code = 0 AND data IS NOT NULL) WHERE dup = 1
), items AS (
    SELECT reply_id, received_at, data.fields AS fields, unnest(data.items) AS item,
           unnest(generate_series(1, len(data.items))) AS item_pos
    FROM ok
), decoded AS (
    SELECT reply_id, CAST(item_pos AS INTEGER) AS item_pos, received_at,
           item[list_position(fields, 'ts_code')] AS ts_code, item[list_position(fields, 'trade_date')] AS trade_date,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'open')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'open')]) AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'high')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'high')]) AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'low')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'low')]) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'close')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'close')]) AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'pre_close')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'pre_close')]) AS DOUBLE) END AS pre_close,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'change')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'change')]) AS DOUBLE) END AS change,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'pct_chg')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'pct_chg')]) AS DOUBLE) END AS pct_chg,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'vol')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'vol')]) AS DOUBLE) END AS vol,
           CASE WHEN regexp_full_match(trim(item[list_position(fields, 'amount')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(item[list_position(fields, 'amount')]) AS DOUBLE) END AS amount
    FROM items
), feed AS (
    SELECT * FROM decoded WHERE ts_code IS NOT NULL AND ts_code <> '' AND trade_date IS NOT NULL AND trade_date <> ''
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY received_at DESC, reply_id DESC, item_pos DESC) AS rn
    FROM feed
), feed_last AS (SELECT * FROM ranked WHERE rn = 1), legacy AS (SELECT DISTINCT ON (ts_code, trade_date) * FROM daily_bars WHERE NOT contains(trade_date, '-')),
j AS (
    SELECT coalesce(l.trade_date, f.trade_date) AS trade_date, l.ts_code IS NOT NULL AS in_l, f.ts_code IS NOT NULL AS in_f,
           (l.open IS NOT DISTINCT FROM f.open AND l.high IS NOT DISTINCT FROM f.high AND l.low IS NOT DISTINCT FROM f.low AND l.close IS NOT DISTINCT FROM f.close AND l.pre_close IS NOT DISTINCT FROM f.pre_close AND l.change IS NOT DISTINCT FROM f.change AND l.pct_chg IS NOT DISTINCT FROM f.pct_chg AND l.vol IS NOT DISTINCT FROM f.vol AND l.amount IS NOT DISTINCT FROM f.amount) AS same
    FROM legacy l FULL OUTER JOIN feed_last f ON l.ts_code = f.ts_code AND l.trade_date = f.trade_date
), per AS (
    SELECT trade_date, count(*) FILTER (in_l) AS legacy_rows, count(*) FILTER (in_f) AS feed_rows,
           count(*) FILTER (in_l AND NOT in_f) AS missing_in_feed, count(*) FILTER (in_f AND NOT in_l) AS extra_in_feed,
           count(*) FILTER (in_l AND in_f AND NOT same) AS changed
    FROM j GROUP BY trade_date
), sole AS (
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
), legacy_dates AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars), span AS (SELECT min(d) AS lo, max(d) AS hi FROM legacy_dates),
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
    WHERE NOT EXISTS (SELECT 1 FROM legacy_dates l WHERE l.ts_code = e.ts_code AND l.d = e.gap_date)
), compared AS (
    SELECT *, missing_in_feed = 0 AND extra_in_feed = 0 AND changed = 0 AS passed, CAST(strptime(trade_date, '%Y%m%d') AS DATE) AS d
    FROM per WHERE legacy_rows > 0 AND feed_rows > 0
), g AS (
    SELECT count(*) AS n FROM gaps, (SELECT min(d) AS lo, max(d) AS hi FROM compared) c WHERE gap_date BETWEEN c.lo AND c.hi
), s AS (
    SELECT count(*) AS trading_days, CAST(max(d) - min(d) + 1 AS INTEGER) AS calendar_days,
           count(*) FILTER (NOT passed) AS failing_days FROM compared
)
SELECT trading_days, calendar_days, failing_days, g.n AS open_gaps,
       coalesce(trading_days >= 20 AND calendar_days >= 30, false) AND failing_days = 0 AND g.n = 0 AS ready
FROM s, g
