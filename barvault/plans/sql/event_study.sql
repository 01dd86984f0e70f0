-- Mean abnormal move from the first bar on or after each event's Shanghai day to the 1st, 5th and 20th bar after it.
WITH store AS (SELECT *, trim(trade_date) AS raw FROM {daily_bar_ingest}),
bars AS (
    SELECT ts_code, close, CAST(try_strptime(replace(raw, '-', ''), '%Y%m%d') AS DATE) AS d FROM store
    WHERE regexp_full_match(raw, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
    QUALIFY d IS NOT NULL AND row_number() OVER (PARTITION BY ts_code, d ORDER BY contains(trade_date, '-')) = 1
), returns AS (
    SELECT *, row_number() OVER w AS n, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
    FROM bars WINDOW w AS (PARTITION BY ts_code ORDER BY d)
), abnormal AS (SELECT *, r - avg(r) OVER (PARTITION BY d) AS a FROM returns),
pairs AS (
    SELECT event_type, fingerprint, unnest(subjects) AS ts_code, CAST(timezone('Asia/Shanghai', timezone('UTC', event_time)) AS DATE) AS day
    FROM {event_ingest} WHERE event_time IS NOT NULL
), starts AS (SELECT p.*, b.n FROM pairs p ASOF JOIN abnormal b ON p.ts_code = b.ts_code AND b.d >= p.day),
moves AS (
    SELECT s.event_type, s.fingerprint, s.ts_code, h.horizon, sum(b.a) AS move
    FROM starts s CROSS JOIN (VALUES (1), (5), (20)) h(horizon) JOIN abnormal b ON b.ts_code = s.ts_code AND b.n BETWEEN s.n AND s.n + h.horizon
    GROUP BY ALL HAVING count(b.a) = h.horizon + 1
)
SELECT event_type, horizon, count(*) AS pairs, avg(move) AS mean_abnormal, stddev_samp(move) AS sd_abnormal FROM moves GROUP BY ALL
