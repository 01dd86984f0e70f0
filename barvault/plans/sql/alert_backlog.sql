-- Current state per alert key, then pending/failed counts per type and channel.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY alert_key ORDER BY updated_at DESC,
        list_position(['PENDING', 'FAILED', 'SENT', 'ACKED', 'DISMISSED'], status) DESC NULLS LAST) AS rn
    FROM alert_log
), cur AS (SELECT * FROM r WHERE rn = 1)
SELECT alert_type, channel, count(*) AS alerts, count(*) FILTER (status = 'PENDING') AS pending,
       count(*) FILTER (status = 'FAILED') AS failed,
       min(created_at) FILTER (status IN ('PENDING', 'FAILED')) AS oldest_open_created_at
FROM cur GROUP BY alert_type, channel
