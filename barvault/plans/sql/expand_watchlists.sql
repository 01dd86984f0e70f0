-- Each watchlist's distinct codes with first line, repeat count and listing details.
WITH codes AS (
    SELECT watchlist_name, line_no, regexp_replace(line, '^[\s\x{00a0}\x{3000}\x{2000}-\x{200a}\x{000b}]+|[\s\x{00a0}\x{3000}\x{2000}-\x{200a}\x{000b}]+$', '', 'g') AS ts_code
    FROM watchlist_lines WHERE NOT starts_with(line, '#')
), wl AS (SELECT * FROM codes WHERE ts_code <> ''), names AS (SELECT ts_code, CASE WHEN count(*) = 1 THEN any_value(name) END AS name FROM stock_listings GROUP BY ts_code)
SELECT w.watchlist_name, w.ts_code, min(w.line_no) AS first_line, count(*) AS times,
       any_value(n.ts_code) IS NOT NULL AS listed, any_value(n.name) AS name,
       CASE WHEN contains(w.ts_code, '.') THEN CASE regexp_extract(w.ts_code, '[^.]*$') WHEN 'SH' THEN 'XSHG'
            WHEN 'SZ' THEN 'XSHE' WHEN 'BJ' THEN 'XBSE' END END AS mic
FROM wl w LEFT JOIN names n USING (ts_code) GROUP BY w.watchlist_name, w.ts_code
