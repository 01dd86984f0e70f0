-- Previous stored close per code in normalised-date order, with change and percent change.
WITH valid AS (SELECT ts_code, trade_date, close, CASE WHEN (CASE WHEN contains(trim(trade_date), '-') THEN regexp_full_match(trim(trade_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(trade_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(trade_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d FROM daily_bars),
lagged AS (
    SELECT ts_code, trade_date, close, lag(close) OVER (PARTITION BY ts_code ORDER BY d, trade_date) AS prev_close
    FROM valid WHERE d IS NOT NULL
)
SELECT ts_code, trade_date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close - prev_close END AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS pct_chg
FROM lagged
