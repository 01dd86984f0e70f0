-- The instrument that each event subject's code named on the event's Shanghai day.
WITH symbols AS (
    SELECT DISTINCT upper(trim(identifier)) AS code, instrument_uid, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to
    FROM instrument_identifiers WHERE identifier_type = 'EXCHANGE_SYMBOL'
), subjects AS (
    SELECT s.fingerprint, s.ts_code, s.role, CAST(timezone('Asia/Shanghai', timezone('UTC', e.event_time)) AS DATE) AS event_day
    FROM {event_subjects} s JOIN {event_ingest} e USING (fingerprint)
), found AS (
    SELECT s.*, (SELECT count(*) FROM symbols y WHERE y.code = s.ts_code) AS known,
           (SELECT list(DISTINCT instrument_uid) FROM symbols y WHERE y.code = s.ts_code AND s.event_day BETWEEN y.valid_from AND y.valid_to) AS held
    FROM subjects s
)
SELECT fingerprint, ts_code, role, event_day,
       CASE WHEN known = 0 THEN 'unknown' WHEN event_day IS NULL THEN 'no_date' WHEN coalesce(len(held), 0) = 0 THEN 'not_valid'
            WHEN len(held) > 1 THEN 'ambiguous' ELSE 'resolved' END AS status,
       CASE WHEN len(held) = 1 THEN held[1] END AS instrument_uid
FROM found
