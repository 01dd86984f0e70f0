-- Per open position: events on its code in the 30 days ending 2026-08-31 (UTC dates).
WITH zones AS (SELECT name FROM pg_timezone_names()),
parsed AS (
    SELECT r.*, regexp_replace(event_time, '^\s+|\s+$', '', 'g') AS s,
           event_timezone IN (SELECT name FROM zones) AS zone_ok
    FROM event_reports r
), shaped AS (
    SELECT *, regexp_extract(s, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?([.,][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                             ['d', 'hm', 'sec', 'frac', 'suffix']) AS m
    FROM parsed
), typed AS (
    SELECT *, try_strptime(m.d || ' ' || m.hm || coalesce(nullif(m.sec, ''), ':00'), '%Y-%m-%d %H:%M:%S') AS local
    FROM shaped
), resolved AS (
    SELECT *,
        CASE WHEN event_time IS NULL THEN NULL
             WHEN NOT coalesce(zone_ok, false) OR event_timezone = '' THEN NULL
             WHEN m.suffix = 'Z' THEN local
             WHEN m.suffix <> '' THEN local - (CASE WHEN starts_with(m.suffix, '-') THEN -1 ELSE 1 END)
                  * (CAST(substr(m.suffix, 2, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(m.suffix, 5, 2) AS INTEGER) * INTERVAL 1 MINUTE)
             ELSE timezone('UTC', timezone(event_timezone, local)) END AS utc,
        event_time IS NULL OR (coalesce(zone_ok, false) AND event_timezone <> '' AND local IS NOT NULL) AS usable
    FROM typed
), usable AS (
    SELECT *, upper(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS etype,
           list_sort(list_distinct(list_filter(list_transform(list_prepend(ts_code, coalesce(related_codes, []::VARCHAR[])),
                     lambda c: nullif(upper(regexp_replace(c, '^\s+|\s+$', '', 'g')), '')), lambda c: c IS NOT NULL))) AS subjects
    FROM resolved WHERE usable
), fp AS (
    SELECT *, sha256(coalesce(etype, '') || '|' || coalesce(strftime(utc, '%Y-%m-%dT%H:%M:%SZ'), '') || '|'
                     || array_to_string(subjects, ',')) AS fingerprint
    FROM usable
), events AS (
    SELECT fingerprint, any_value(utc) AS utc FROM fp GROUP BY fingerprint
), codes AS (
    SELECT DISTINCT fingerprint, nullif(upper(regexp_replace(c, '^\s+|\s+$', '', 'g')), '') AS ts_code
    FROM (SELECT fingerprint, unnest(list_prepend(ts_code, coalesce(related_codes, []::VARCHAR[]))) AS c FROM fp)
), recent AS (
    SELECT c.ts_code, count(*) AS events, max(e.utc) AS latest_event_time
    FROM codes c JOIN events e USING (fingerprint)
    WHERE c.ts_code IS NOT NULL AND CAST(e.utc AS DATE) BETWEEN DATE '2026-08-02' AND DATE '2026-08-31'
    GROUP BY c.ts_code
), rows AS (
    SELECT DISTINCT account_name, upper(trim(ts_code)) AS ts_code, quantity, CASE WHEN (CASE WHEN contains(trim(as_of_date), '-') THEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') ELSE regexp_full_match(trim(as_of_date), '[0-9]{8}') END) AND CAST(substr(replace(trim(as_of_date), '-', ''), 1, 4) AS INTEGER) >= 1 THEN CAST(try_strptime(replace(trim(as_of_date), '-', ''), '%Y%m%d') AS DATE) END AS d, received_at, avg_cost,
           currency_code, broker, account_type, base_currency, as_of_date, status, source
    FROM broker_positions
), valid AS (SELECT * FROM rows WHERE d IS NOT NULL),
latest AS (SELECT account_name, max(d) AS latest_d FROM valid GROUP BY account_name),
last_row AS (
    SELECT *, row_number() OVER (PARTITION BY account_name, ts_code ORDER BY d DESC, received_at DESC, quantity DESC) AS rn
    FROM valid
), open_pos AS (
    SELECT r.account_name, r.ts_code, r.quantity FROM last_row r JOIN latest l USING (account_name)
    WHERE r.rn = 1 AND r.d = l.latest_d AND r.quantity > 0
)
SELECT o.account_name, o.ts_code, o.quantity, coalesce(r.events, 0) AS events, r.latest_event_time
FROM open_pos o LEFT JOIN recent r USING (ts_code)
