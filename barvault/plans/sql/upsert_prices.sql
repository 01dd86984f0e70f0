-- Legacy prices (compact date wins) and feed prices keyed by code, date, adjustment and source.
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
), legacy AS (
    SELECT ts_code, d AS trade_date, 'RAW' AS adjustment_type, 'LEGACY' AS source, open, high, low, close, vol, amount,
           NULL::TIMESTAMPTZ AS first_loaded_at, NULL::TIMESTAMPTZ AS loaded_at
    FROM (SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d,
                 row_number() OVER (PARTITION BY ts_code, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END ORDER BY contains(trade_date, '-'),
                                    trade_date DESC) AS k FROM daily_bars)
    WHERE d IS NOT NULL AND k = 1
), fed AS (
    SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM feed
), feed_prices AS (
    SELECT ts_code, d AS trade_date, 'RAW' AS adjustment_type, 'FEED' AS source,
           arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'vol': vol, 'amount': amount},
                   (received_at, reply_id, item_pos)) AS v,
           min(received_at) AS first_loaded_at, max(received_at) AS loaded_at
    FROM fed WHERE d IS NOT NULL GROUP BY ts_code, d
)
SELECT * FROM legacy
UNION ALL
SELECT ts_code, trade_date, adjustment_type, source, v.open, v.high, v.low, v.close, v.vol, v.amount, first_loaded_at, loaded_at
FROM feed_prices
