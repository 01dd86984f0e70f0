-- Rows and date range of the archive tier (valid dates before 2026-01-01) and the hot tier.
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
), versions AS (
    SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, 0 AS prio, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS reply_id,
           NULL::INTEGER AS item_pos FROM daily_bars
    UNION ALL
    SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, 1, received_at, reply_id, item_pos FROM feed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                 ORDER BY prio DESC, received_at DESC NULLS LAST, reply_id DESC NULLS LAST,
                                          item_pos DESC NULLS LAST) AS rn
    FROM versions
), s AS (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM ranked WHERE rn = 1)
SELECT 'archive' AS tier, count(*) AS rows, min(d) AS min_date, max(d) AS max_date FROM s WHERE d < DATE '2026-01-01'
UNION ALL
SELECT 'hot', count(*), min(d), max(d) FROM s WHERE d IS NULL OR d >= DATE '2026-01-01'
