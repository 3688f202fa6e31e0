-- Daily language-model usage over distinct runs.
WITH r AS (SELECT DISTINCT * FROM ai_model_runs)
SELECT CAST(created_at AS DATE) AS date, count(*) AS calls,
       CAST(coalesce(sum(input_tokens + output_tokens), 0) AS BIGINT) AS tokens,
       CAST(coalesce(round_even(sum(cost_usd), 4), 0) AS DOUBLE) AS cost_usd
FROM r GROUP BY 1
