-- Events with a current general importance of 4 or 5 that no alert has been delivered for.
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
),
of_event AS (SELECT fingerprint, report_id FROM fp),
scores AS (
    SELECT o.report_id, a.importance_score FROM {latest_analyses} a JOIN model_outputs o USING (output_id)
    WHERE o.kind = 'GENERIC' AND a.importance_score BETWEEN 1 AND 5
), importance AS (SELECT fingerprint, max(importance_score) AS importance FROM of_event JOIN scores USING (report_id) GROUP BY fingerprint),
current AS (
    SELECT * FROM alert_log
    QUALIFY row_number() OVER (PARTITION BY alert_key ORDER BY updated_at DESC, list_position(['PENDING', 'FAILED', 'SENT', 'ACKED', 'DISMISSED'], status) DESC) = 1
), alerts AS (
    SELECT fingerprint, count(*) FILTER (status IN ('SENT', 'ACKED', 'DISMISSED')) AS handled, count(*) FILTER (status = 'PENDING') AS pending,
           count(*) FILTER (status = 'FAILED') AS failed
    FROM current JOIN of_event USING (report_id) GROUP BY fingerprint
)
SELECT e.fingerprint, e.event_type, e.event_time, e.first_detected_at, importance, coalesce(pending, 0) AS pending, coalesce(failed, 0) AS failed
FROM {event_ingest} e JOIN importance USING (fingerprint) LEFT JOIN alerts USING (fingerprint)
WHERE importance >= 4 AND coalesce(handled, 0) = 0
