-- One BACKFILL run per fetch-log row, started at the fetch time read in Asia/Shanghai.
WITH p AS (
    SELECT *, regexp_replace(fetched_at, '^\s+|\s+$', '', 'g') AS s FROM fetch_log
), t AS (
    SELECT *, regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS shape,
           try_strptime(substr(replace(s, 'T', ' '), 1, 19), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS local
    FROM p
)
SELECT trade_date, 'BACKFILL' AS trigger_type, 'SUCCESS' AS status,
       CASE WHEN shape THEN timezone('UTC', timezone('Asia/Shanghai', local)) END AS started_at, fetched_at AS started_at_raw,
       rows AS rows_loaded,
       CASE WHEN fetched_at IS NULL THEN 'time_missing' WHEN NOT shape THEN 'bad_format'
            WHEN local IS NULL THEN 'invalid_time' END AS error
FROM t
