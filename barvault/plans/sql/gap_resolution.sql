-- Every recorded gap; an open one closes with the first bar of its code and date (or of its date) received after it was recorded.
WITH bars AS (
    SELECT ts_code, reply_id, received_at,
           CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(replace(trim(trade_date), '-', ''), '%Y%m%d') AS DATE) END AS d
    FROM {decode_payloads}
), first AS (
    SELECT g.gap_id, min({'t': b.received_at, 'r': b.reply_id}) AS f
    FROM data_gaps g JOIN bars b ON b.d = g.gap_date AND b.received_at > g.created_at AND (g.ts_code IS NULL OR g.ts_code = b.ts_code)
    WHERE g.status = 'OPEN' GROUP BY g.gap_id
)
SELECT g.gap_id, g.ts_code, g.gap_date, CASE WHEN f IS NULL THEN g.status ELSE 'RESOLVED' END AS status, f.t AS resolved_at, f.r AS reply_id
FROM data_gaps g LEFT JOIN first USING (gap_id)
