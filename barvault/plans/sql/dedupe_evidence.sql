-- One evidence row per event, source and evidence key; exactly one primary per event.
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
), keyed AS (
    SELECT *, regexp_extract(trim(url), '^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?', ['scheme', 'host', 'path', 'query']) AS u
    FROM fp
), normal AS (
    SELECT *, CASE WHEN url IS NULL THEN NULL ELSE
        (CASE WHEN u.scheme <> '' THEN lower(u.scheme) || '://' ELSE '' END) || lower(u.host)
        || (CASE WHEN length(u.path) > 1 AND ends_with(u.path, '/') THEN substr(u.path, 1, length(u.path) - 1) ELSE u.path END)
        || (CASE WHEN len(list_filter(string_split(u.query, '&'), lambda p: p <> '' AND NOT starts_with(p, 'utm_'))) > 0
                 THEN '?' || array_to_string(list_filter(string_split(u.query, '&'), lambda p: p <> '' AND NOT starts_with(p, 'utm_')), '&')
                 ELSE '' END) END AS nurl
    FROM keyed
), k AS (
    SELECT *, CASE WHEN trim(native_id) <> '' THEN trim(native_id) WHEN nurl <> '' THEN nurl
                   WHEN lower(artifact_uid) <> '' THEN lower(artifact_uid) ELSE content_hash END AS evidence_key,
              CASE WHEN trim(native_id) <> '' THEN 'native' WHEN nurl <> '' THEN 'url'
                   WHEN lower(artifact_uid) <> '' THEN 'artifact' ELSE 'content' END AS key_kind
    FROM normal
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fingerprint, source_code, evidence_key ORDER BY detected_at, report_id) AS rn,
           count(*) OVER (PARTITION BY fingerprint, source_code, evidence_key) AS copies,
           first_value(report_id) OVER (PARTITION BY fingerprint ORDER BY detected_at, report_id) AS first_id
    FROM k
)
SELECT fingerprint, source_code, evidence_key, key_kind, report_id, evidence_type, content_hash, detected_at, copies,
       report_id = first_id AS is_primary
FROM ranked WHERE rn = 1
