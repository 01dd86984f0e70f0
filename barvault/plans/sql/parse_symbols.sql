-- Symbol, suffix and market identifier of every distinct raw code.
WITH codes AS (SELECT ts_code FROM daily_bars UNION SELECT ts_code FROM stock_listings),
parts AS (
    SELECT ts_code, split_part(ts_code, '.', 1) AS symbol,
           CASE WHEN contains(ts_code, '.') THEN regexp_extract(ts_code, '[^.]*$') END AS suffix
    FROM codes WHERE ts_code IS NOT NULL
)
SELECT ts_code, symbol, suffix,
       CASE suffix WHEN 'SH' THEN 'XSHG' WHEN 'SZ' THEN 'XSHE' WHEN 'BJ' THEN 'XBSE' END AS mic,
       suffix IN ('SH', 'SZ', 'BJ') AND suffix IS NOT NULL AS accepted
FROM parts
