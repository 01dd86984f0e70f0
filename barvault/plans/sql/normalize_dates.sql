-- Every distinct raw date text, normalised, with the reason for a reject.
WITH raws AS (
    SELECT trade_date AS raw FROM daily_bars UNION SELECT list_date FROM stock_listings
    UNION SELECT trade_date FROM fetch_log UNION SELECT as_of_date FROM broker_positions
), d AS (
    SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s, CASE WHEN (CASE WHEN contains(trim(raw), '-') THEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(raw), '[0-9]{8}') END) AND CAST(substr(replace(trim(raw), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(raw), '-', ''), '%Y%m%d') AS DATE) END AS date FROM raws WHERE raw IS NOT NULL
)
SELECT raw, date, coalesce(raw = strftime(date, '%Y-%m-%d'), false) AS is_canonical,
       CASE WHEN s = '' THEN 'blank_date'
            WHEN NOT (CASE WHEN contains(s, '-') THEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           ELSE regexp_full_match(s, '[0-9]{8}') END) THEN 'bad_format'
            WHEN CAST(substr(replace(s, '-', ''), 1, 4) AS INTEGER) < 1 THEN 'year_out_of_range'
            WHEN date IS NULL THEN 'invalid_calendar_date' END AS error
FROM d
