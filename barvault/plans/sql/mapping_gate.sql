-- Traded codes without a listing or with an unknown exchange suffix.
WITH codes AS (SELECT DISTINCT ts_code FROM daily_bars)
SELECT c.ts_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stock_listings l WHERE l.ts_code = c.ts_code) THEN 'no_listing'
            WHEN regexp_extract(c.ts_code, '[^.]*$') NOT IN ('SH', 'SZ', 'BJ') THEN 'unknown_suffix' END AS reason
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM stock_listings l WHERE l.ts_code = c.ts_code)
   OR regexp_extract(c.ts_code, '[^.]*$') NOT IN ('SH', 'SZ', 'BJ')
