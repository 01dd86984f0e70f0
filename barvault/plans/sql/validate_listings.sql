-- Listing rows that make the identity mapping unsafe, with the first failing check.
WITH l AS (SELECT *, count(*) OVER (PARTITION BY ts_code) AS n FROM stock_listings),
r AS (
    SELECT ts_code, name, list_date,
           CASE WHEN (ts_code IS NULL OR regexp_replace(ts_code, '^\s+|\s+$', '', 'g') = '') THEN 'blank_code'
                WHEN (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '') THEN 'blank_name'
                WHEN (list_date IS NULL OR regexp_replace(list_date, '^\s+|\s+$', '', 'g') = '') THEN 'blank_date'
                WHEN CASE WHEN (CASE WHEN contains(trim(list_date), '-') THEN regexp_full_match(trim(list_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(list_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(list_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(list_date), '-', ''), '%Y%m%d') AS DATE) END IS NULL THEN 'invalid_date'
                WHEN n > 1 THEN 'duplicate_code' END AS reason
    FROM l
)
SELECT * FROM r WHERE reason IS NOT NULL
