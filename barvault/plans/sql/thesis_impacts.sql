-- Per thesis: current thesis analyses by direction, worst severity, any invalidation.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY report_id, thesis_id, model_provider, model_id, prompt_version
                                 ORDER BY created_at DESC, output_id DESC) AS rn
    FROM model_outputs
), cur AS (SELECT * FROM r WHERE rn = 1 AND kind = 'THESIS'),
per AS (
    SELECT thesis_id, count(*) AS analyses,
           count(*) FILTER (impact_direction = 'POSITIVE') AS positive,
           count(*) FILTER (impact_direction = 'NEGATIVE') AS negative,
           count(*) FILTER (impact_direction = 'NEUTRAL') AS neutral,
           count(*) FILTER (impact_direction = 'MIXED') AS mixed,
           max(impact_severity) AS max_severity, coalesce(bool_or(invalidate_triggered), false) AS invalidated,
           max(created_at) AS last_analysis_at
    FROM cur GROUP BY thesis_id
)
SELECT t.thesis_id, t.ts_code, t.status, coalesce(analyses, 0) AS analyses, coalesce(positive, 0) AS positive,
       coalesce(negative, 0) AS negative, coalesce(neutral, 0) AS neutral, coalesce(mixed, 0) AS mixed,
       max_severity, coalesce(invalidated, false) AS invalidated, last_analysis_at
FROM theses t LEFT JOIN per p ON p.thesis_id = t.thesis_id
