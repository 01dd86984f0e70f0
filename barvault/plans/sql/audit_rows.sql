-- Violated row rules of model outputs and theses.
WITH mo AS (
    SELECT output_id AS row_id, unnest(list_filter([
        CASE WHEN kind NOT IN ('GENERIC', 'THESIS') THEN 'kind_enum' END,
        CASE WHEN length(analysis_uid) <> 36 THEN 'analysis_uid_length' END,
        CASE WHEN importance_score < 1 OR importance_score > 5 THEN 'importance_score_range' END,
        CASE WHEN kind = 'THESIS' AND thesis_id IS NULL THEN 'thesis_id_required' END,
        CASE WHEN kind = 'THESIS' AND (impact_direction IS NULL
             OR impact_direction NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED')) THEN 'impact_direction_enum' END,
        CASE WHEN kind = 'THESIS' AND (impact_severity IS NULL OR impact_severity < 1 OR impact_severity > 5)
             THEN 'impact_severity_range' END,
        CASE WHEN kind = 'GENERIC' AND thesis_id IS NOT NULL THEN 'thesis_id_null' END], lambda x: x IS NOT NULL)) AS rule
    FROM model_outputs
), th AS (
    SELECT thesis_id AS row_id, unnest(list_filter([
        CASE WHEN status NOT IN ('DRAFT', 'ACTIVE', 'INVALIDATED', 'ARCHIVED') THEN 'status_enum' END,
        CASE WHEN title IS NULL OR trim(title) = '' THEN 'title_not_empty' END], lambda x: x IS NOT NULL)) AS rule
    FROM theses
)
SELECT 'model_outputs' AS table_name, row_id, rule FROM mo UNION ALL SELECT 'theses', row_id, rule FROM th
