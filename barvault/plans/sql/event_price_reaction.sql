-- First bar on or after each event's Shanghai day, per event subject, with its move against the previous close.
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
), zones AS (SELECT name FROM pg_timezone_names()),
parsed AS (
    SELECT r.*, regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS s,
           event_timezone IN (SELECT name FROM zones) AS zone_ok
    FROM event_reports r
), shaped AS (
    SELECT *, regexp_extract(s, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?([.,][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                             ['d', 'hm', 'sec', 'frac', 'suffix']) AS m
    FROM parsed
), typed AS (
    SELECT *, try_strptime(m.d || ' ' || m.hm || coalesce(nullif(m.sec, ''), ':00'), '%Y-%m-%d %H:%M:%S') AS local
    FROM shaped
), resolved AS (
    SELECT *,
        CASE WHEN event_time IS NULL THEN NULL
             WHEN NOT coalesce(zone_ok, false) OR event_timezone = '' THEN NULL
             WHEN m.suffix = 'Z' THEN local
             WHEN m.suffix <> '' THEN local - (CASE WHEN starts_with(m.suffix, '-') THEN -1 ELSE 1 END)
                  * (CAST(substr(m.suffix, 2, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(m.suffix, 5, 2) AS INTEGER) * INTERVAL 1 MINUTE)
             ELSE timezone('UTC', timezone(event_timezone, local)) END AS utc,
        event_time IS NULL OR (coalesce(zone_ok, false) AND event_timezone <> '' AND local IS NOT NULL) AS usable
    FROM typed
), usable AS (
    SELECT *, upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS etype,
           list_sort(list_distinct(list_filter(list_transform(list_prepend(ts_code, coalesce(related_codes, []::VARCHAR[])),
                     lambda c: nullif(upper(regexp_replace(c, '^\s+|\s+$', '', 'g')), '')), lambda c: c IS NOT NULL))) AS subjects
    FROM resolved WHERE usable
), fp AS (
    SELECT *, sha256(coalesce(etype, '') || '|' || coalesce(strftime(utc, '%Y-%m-%dT%H:%M:%SZ'), '') || '|'
                     || array_to_string(subjects, ',')) AS fingerprint
    FROM usable
), store AS (SELECT * FROM ranked WHERE rn = 1),
canon AS (
    SELECT ts_code, d, close FROM (
        SELECT *, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d,
               row_number() OVER (PARTITION BY ts_code, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END ORDER BY contains(trade_date, '-')) AS k
        FROM store) WHERE d IS NOT NULL AND k = 1
), bars AS (SELECT ts_code, d, close, lag(close) OVER (PARTITION BY ts_code ORDER BY d) AS prev_close FROM canon),
events AS (
    SELECT fingerprint, any_value(utc) AS utc, any_value(subjects) AS subjects FROM fp GROUP BY fingerprint
), pairs AS (
    SELECT fingerprint, unnest(subjects) AS ts_code, CAST(timezone('Asia/Shanghai', timezone('UTC', utc)) AS DATE) AS day
    FROM events WHERE utc IS NOT NULL
)
SELECT p.fingerprint, p.ts_code, b.d AS bar_date, b.close, b.prev_close,
       CASE WHEN b.prev_close <> 0 THEN (b.close - b.prev_close) / b.prev_close * 100 END AS pct_move
FROM pairs p ASOF JOIN bars b ON p.ts_code = b.ts_code AND b.d >= p.day
