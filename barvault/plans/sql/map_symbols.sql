-- One identity row per traded code with exactly one valid listing and a known suffix.
WITH codes AS (SELECT DISTINCT ts_code FROM daily_bars),
sole AS (
    SELECT ts_code, any_value(name) AS name, any_value(list_date) AS list_date_raw
    FROM stock_listings GROUP BY ts_code HAVING count(*) = 1
)
SELECT c.ts_code, split_part(c.ts_code, '.', 1) AS symbol,
       CASE regexp_extract(c.ts_code, '[^.]*$') WHEN 'SH' THEN 'XSHG' WHEN 'SZ' THEN 'XSHE' ELSE 'XBSE' END AS mic,
       s.name, CASE WHEN (CASE WHEN contains(trim(s.list_date_raw), '-') THEN regexp_full_match(trim(s.list_date_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(s.list_date_raw), '[0-9]{8}') END) AND CAST(substr(replace(trim(s.list_date_raw), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(s.list_date_raw), '-', ''), '%Y%m%d') AS DATE) END AS list_date, s.list_date_raw
FROM codes c JOIN sole s ON s.ts_code = c.ts_code
WHERE regexp_extract(c.ts_code, '[^.]*$') IN ('SH', 'SZ', 'BJ')
  AND NOT (s.ts_code IS NULL OR regexp_replace(s.ts_code, '^\s+|\s+$', '', 'g') = '') AND NOT (s.name IS NULL OR regexp_replace(s.name, '^\s+|\s+$', '', 'g') = '') AND NOT (s.list_date_raw IS NULL OR regexp_replace(s.list_date_raw, '^\s+|\s+$', '', 'g') = '')
  AND CASE WHEN (CASE WHEN contains(trim(s.list_date_raw), '-') THEN regexp_full_match(trim(s.list_date_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(s.list_date_raw), '[0-9]{8}') END) AND CAST(substr(replace(trim(s.list_date_raw), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(s.list_date_raw), '-', ''), '%Y%m%d') AS DATE) END IS NOT NULL
