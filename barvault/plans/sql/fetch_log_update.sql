-- Fetch log upserted from successful replies: new time and distinct-code count, old note kept.
WITH ok AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id) AS dup FROM bar_replies
                   WHERE code = 0 AND data IS NOT NULL) WHERE dup = 1
), req AS (SELECT reply_id, json_extract_string(params, '$.trade_date') AS trade_date, received_at, data FROM ok),
codes AS (
    SELECT trade_date, unnest(data.items)[list_position(data.fields, 'ts_code')] AS ts_code FROM req
), fetched AS (
    SELECT r.trade_date, strftime(timezone('Asia/Shanghai', max(r.received_at)), '%Y-%m-%dT%H:%M:%S') AS fetched_at,
           (SELECT count(DISTINCT c.ts_code) FROM codes c WHERE c.trade_date = r.trade_date AND c.ts_code <> '') AS n
    FROM req r WHERE r.trade_date IS NOT NULL GROUP BY r.trade_date
)
SELECT coalesce(f.trade_date, l.trade_date) AS trade_date,
       CASE WHEN f.trade_date IS NOT NULL THEN f.fetched_at ELSE l.fetched_at END AS fetched_at,
       CASE WHEN f.trade_date IS NOT NULL THEN f.n ELSE l.rows END AS rows,
       CASE WHEN l.trade_date IS NULL THEN '' ELSE l.note END AS note
FROM fetch_log l FULL OUTER JOIN fetched f ON l.trade_date = f.trade_date
