-- Language-model totals over distinct runs.
WITH r AS (SELECT DISTINCT * FROM ai_model_runs)
SELECT count(*) AS calls,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens,
       CAST(coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0) AS BIGINT) AS total_tokens,
       CAST(coalesce(round_even(sum(cost_usd), 4), 0) AS DOUBLE) AS cost_usd,
       CAST(coalesce(round_even(avg(latency_ms), 0), 0) AS BIGINT) AS avg_latency_ms
FROM r
