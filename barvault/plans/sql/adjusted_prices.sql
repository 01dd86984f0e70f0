-- Forward- and backward-adjusted prices: the ingested store times the factor sent last for each code and date.
WITH items AS (
    SELECT reply_id, received_at, data.fields AS fields, unnest(data.items) AS item, unnest(generate_series(1, len(data.items))) AS item_pos
    FROM (SELECT DISTINCT ON (reply_id) * FROM factor_replies WHERE code = 0 AND data IS NOT NULL AND api_name = 'adj_factor')
), sent AS (
    SELECT *, item[list_position(fields, 'ts_code')] AS ts_code, trim(item[list_position(fields, 'trade_date')]) AS raw,
           trim(item[list_position(fields, 'adj_factor')]) AS factor_text
    FROM items
), factors AS (
    SELECT ts_code, CAST(try_strptime(replace(raw, '-', ''), '%Y%m%d') AS DATE) AS d,
           CASE WHEN regexp_full_match(factor_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(factor_text AS DOUBLE) END AS factor
    FROM sent WHERE ts_code <> '' AND regexp_full_match(raw, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
    QUALIFY row_number() OVER (PARTITION BY ts_code, d ORDER BY received_at DESC, reply_id DESC, item_pos DESC) = 1
), store AS (SELECT *, trim(trade_date) AS raw FROM {daily_bar_ingest}),
bars AS (
    SELECT *, CAST(try_strptime(replace(raw, '-', ''), '%Y%m%d') AS DATE) AS d FROM store
    WHERE regexp_full_match(raw, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
    QUALIFY d IS NOT NULL AND row_number() OVER (PARTITION BY ts_code, d ORDER BY contains(trade_date, '-')) = 1
), factored AS (
    SELECT b.*, f.factor, max_by(f.factor, b.d) OVER (PARTITION BY b.ts_code) AS latest
    FROM bars b JOIN factors f ON f.ts_code = b.ts_code AND f.d = b.d WHERE f.factor > 0
)
SELECT ts_code, d AS trade_date, 'BWD' AS adjustment_type, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close FROM factored
UNION ALL
SELECT ts_code, d, 'FWD', open * factor / latest, high * factor / latest, low * factor / latest, close * factor / latest FROM factored
