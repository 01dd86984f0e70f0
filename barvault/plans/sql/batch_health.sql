-- Rows loaded per fetched trade date, the store total after ingest, and the thin-day flag.
WITH ok AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id) AS dup FROM bar_replies
                   WHERE code = 0 AND data IS NOT NULL) WHERE dup = 1
), codes AS (
    SELECT json_extract_string(params, '$.trade_date') AS trade_date,
           unnest(data.items)[list_position(data.fields, 'ts_code')] AS ts_code FROM ok
), dates AS (SELECT DISTINCT json_extract_string(params, '$.trade_date') AS trade_date FROM ok),
loaded AS (
    SELECT d.trade_date, (SELECT count(DISTINCT c.ts_code) FROM codes c WHERE c.trade_date = d.trade_date AND c.ts_code <> '') AS loaded
    FROM dates d WHERE d.trade_date IS NOT NULL
), items AS (
    SELECT unnest(data.items) AS item, data.fields AS fields FROM ok
), feed AS (
    SELECT DISTINCT item[list_position(fields, 'ts_code')] AS ts_code, item[list_position(fields, 'trade_date')] AS trade_date
    FROM items
), store AS (
    SELECT ts_code, trade_date FROM daily_bars UNION
    SELECT ts_code, trade_date FROM feed WHERE ts_code IS NOT NULL AND ts_code <> '' AND trade_date IS NOT NULL AND trade_date <> ''
)
SELECT trade_date, loaded, (SELECT count(*) FROM store) AS store_total, loaded < 100 AS thin FROM loaded
