-- References to reports and theses that do not exist, with the number of child rows.
WITH refs AS (
    SELECT 'model_outputs.report_id' AS reference, report_id AS v, report_id IN (SELECT report_id FROM event_reports) AS ok FROM model_outputs
    UNION ALL SELECT 'model_outputs.thesis_id', thesis_id, thesis_id IN (SELECT thesis_id FROM theses) FROM model_outputs
    UNION ALL SELECT 'alert_log.report_id', report_id, report_id IN (SELECT report_id FROM event_reports) FROM alert_log
    UNION ALL SELECT 'alert_log.thesis_id', thesis_id, thesis_id IN (SELECT thesis_id FROM theses) FROM alert_log
)
SELECT reference, v AS missing_value, count(*) AS n FROM refs WHERE v IS NOT NULL AND NOT ok GROUP BY reference, v
