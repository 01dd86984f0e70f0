-- Legacy store (compact dates) against the feed's last bar per key, per raw date held by both.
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
)
SELECT *, missing_in_feed = 0 AND extra_in_feed = 0 AND changed = 0 AS passed FROM per WHERE legacy_rows > 0 AND feed_rows > 0
