-- One event per fingerprint of normalised facts; the earliest detected report is the first.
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY detected_at, report_id) AS rn,
           count(*) OVER (PARTITION BY fingerprint) AS report_count FROM fp
), sources AS (SELECT fingerprint, count(DISTINCT source_code) AS source_count FROM fp GROUP BY fingerprint)
SELECT fingerprint, etype AS event_type, utc AS event_time, subjects, source_code AS discovered_by_source, title, summary,
       detected_at AS first_detected_at, report_count, source_count
FROM ranked JOIN sources USING (fingerprint) WHERE rn = 1
