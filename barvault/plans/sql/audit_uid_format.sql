-- Stored UIDs that are not lower-case 8-4-4-4-12 hex, with row counts.
WITH v AS (
    SELECT 'model_outputs.analysis_uid' AS column_name, analysis_uid AS value FROM model_outputs
    UNION ALL SELECT 'alert_log.alert_uid', alert_uid FROM alert_log
    UNION ALL SELECT 'event_reports.artifact_uid', artifact_uid FROM event_reports
)
SELECT column_name, value, count(*) AS n FROM v
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY column_name, value
