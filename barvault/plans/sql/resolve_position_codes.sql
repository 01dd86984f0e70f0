-- Which listing held each position code on its date.
WITH pos AS (
    SELECT DISTINCT upper(trim(ts_code)) AS ts_code, CASE WHEN (CASE WHEN contains(trim(as_of_date), '-') THEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(as_of_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(as_of_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(as_of_date), '-', ''), '%Y%m%d') AS DATE) END AS as_of_date FROM broker_positions
), p AS (SELECT * FROM pos WHERE as_of_date IS NOT NULL),
m AS (
    SELECT p.ts_code, p.as_of_date, count(l.ts_code) AS rows,
           count(*) FILTER (CASE WHEN (CASE WHEN contains(trim(l.list_date), '-') THEN regexp_full_match(trim(l.list_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(l.list_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(l.list_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(l.list_date), '-', ''), '%Y%m%d') AS DATE) END <= p.as_of_date) AS matches,
           max(l.name) FILTER (CASE WHEN (CASE WHEN contains(trim(l.list_date), '-') THEN regexp_full_match(trim(l.list_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(l.list_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(l.list_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(l.list_date), '-', ''), '%Y%m%d') AS DATE) END <= p.as_of_date) AS match_name
    FROM p LEFT JOIN stock_listings l ON l.ts_code = p.ts_code GROUP BY p.ts_code, p.as_of_date
)
SELECT ts_code, as_of_date,
       CASE WHEN rows = 0 THEN 'unknown' WHEN matches = 0 THEN 'not_yet_listed' WHEN matches = 1 THEN 'resolved'
            ELSE 'ambiguous' END AS status, matches, CASE WHEN matches = 1 THEN match_name END AS name
FROM m
