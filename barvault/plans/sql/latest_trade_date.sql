-- Trade date to fetch for 2026-08-23: SSE calendar first, then the probe code 000001.SZ.
WITH near AS (SELECT strftime(DATE '2026-08-23' - CAST(i AS INTEGER), '%Y%m%d') AS d FROM range(20) t(i)),
far AS (SELECT strftime(DATE '2026-08-23' - 20 - CAST(i AS INTEGER), '%Y%m%d') AS d FROM range(20) t(i)),
has_cal AS (SELECT count(*) > 0 AS ok FROM trade_calendar WHERE exchange = 'SSE'),
cal AS (SELECT max(cal_date) AS d FROM trade_calendar WHERE exchange = 'SSE' AND is_open = 1 AND cal_date IN (SELECT d FROM near)),
probe_near AS (SELECT max(trade_date) AS d FROM daily_bars WHERE ts_code = '000001.SZ' AND trade_date IN (SELECT d FROM near)),
probe_far AS (SELECT max(trade_date) AS d FROM daily_bars WHERE ts_code = '000001.SZ' AND trade_date IN (SELECT d FROM far)),
pick AS (
    SELECT CASE WHEN cal.d IS NOT NULL THEN cal.d WHEN has_cal.ok THEN probe_far.d ELSE probe_near.d END AS trade_date,
           CASE WHEN cal.d IS NOT NULL THEN 'calendar' ELSE 'probe' END AS method
    FROM cal, has_cal, probe_near, probe_far
)
SELECT * FROM pick WHERE trade_date IS NOT NULL
