-- Every distinct (raw, zone) of report times and fetch times, as a UTC instant or a reject reason.
WITH pairs AS (
    SELECT DISTINCT event_time AS raw, event_timezone AS zone FROM event_reports WHERE event_time IS NOT NULL
    UNION SELECT DISTINCT fetched_at, 'Asia/Shanghai' FROM fetch_log
), zones AS (SELECT name FROM pg_timezone_names()),
p AS (
    SELECT raw, zone, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s, coalesce(zone IN (SELECT name FROM zones), false) AS zone_ok
    FROM pairs
), shaped AS (
    SELECT *, regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS ok,
           regexp_extract(s, '(Z|[+-][0-9]{2}:[0-9]{2})$') AS suffix,
           try_strptime(substr(s, 1, 10) || ' ' || substr(s, 12, 5) || CASE WHEN substr(s, 17, 1) = ':' THEN substr(s, 17, 3) ELSE ':00' END,
                        '%Y-%m-%d %H:%M:%S') AS local
    FROM p
), r AS (
    SELECT *, CASE WHEN raw IS NULL OR NOT ok OR NOT zone_ok OR zone = '' OR local IS NULL THEN NULL
                   WHEN suffix = 'Z' THEN local
                   WHEN suffix <> '' THEN local - (CASE WHEN starts_with(suffix, '-') THEN -1 ELSE 1 END)
                        * (CAST(substr(suffix, 2, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(suffix, 5, 2) AS INTEGER) * INTERVAL 1 MINUTE)
                   ELSE timezone('UTC', timezone(zone, local)) END AS utc
    FROM shaped
)
SELECT raw, zone, utc,
       CASE WHEN zone IS NULL OR zone = '' THEN 'zone_missing' WHEN NOT zone_ok THEN 'zone_unknown'
            WHEN raw IS NULL THEN 'time_missing' WHEN NOT ok THEN 'bad_format' WHEN utc IS NULL THEN 'invalid_time' END AS error
FROM r
