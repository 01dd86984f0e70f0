-- Newest output per report, thesis, model and prompt (created_at, then output_id).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY report_id, thesis_id, model_provider, model_id, prompt_version
                                 ORDER BY created_at DESC, output_id DESC) AS rn
    FROM model_outputs
)
SELECT report_id, thesis_id, model_provider, model_id, prompt_version, output_id, analysis_version,
       importance_score, created_at
FROM r WHERE rn = 1
