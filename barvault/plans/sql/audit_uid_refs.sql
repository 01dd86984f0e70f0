-- Instrument references of stored positions that are malformed or not held by the public identifiers.
SELECT instrument_uid AS value,
       CASE WHEN regexp_full_match(instrument_uid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'missing' ELSE 'bad_format' END AS reason,
       count(*) AS n
FROM positions
WHERE instrument_uid IS NOT NULL
  AND (NOT regexp_full_match(instrument_uid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
       OR instrument_uid NOT IN (SELECT instrument_uid FROM instrument_identifiers WHERE instrument_uid IS NOT NULL))
GROUP BY ALL
