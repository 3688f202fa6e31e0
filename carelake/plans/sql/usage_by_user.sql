-- Language-model usage per guardian, through the run's session.
WITH r AS (SELECT DISTINCT * FROM ai_model_runs)
SELECT g.id AS guardian_id, any_value(g.full_name) AS guardian, any_value(u.phone_number) AS phone,
       count(*) AS calls,
       CAST(coalesce(sum(r.input_tokens + r.output_tokens), 0) AS BIGINT) AS tokens,
       CAST(coalesce(round_even(sum(r.cost_usd), 4), 0) AS DOUBLE) AS cost_usd
FROM r JOIN chat_sessions cs ON cs.id = r.session_id
JOIN guardians g ON g.id = cs.guardian_id JOIN users u ON u.id = g.user_id
GROUP BY g.id
