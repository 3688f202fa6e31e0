WITH accounts AS (
  SELECT id, created_at FROM users
  WHERE role = 'guardian' AND created_at < TIMESTAMP '2025-12-01' AND id IN (SELECT user_id FROM guardians)
), grid AS (
  SELECT a.id, strftime(a.created_at, '%Y-%m') AS cohort, CAST(n AS INTEGER) AS month_no,
         date_trunc('month', a.created_at) + to_months(CAST(n AS INTEGER)) AS begins
  FROM accounts a, generate_series(0, 60) s(n)
  WHERE date_trunc('month', a.created_at) + to_months(CAST(n AS INTEGER)) < TIMESTAMP '2025-12-01'
), visits AS (
  SELECT DISTINCT g.user_id AS id, date_trunc('month', s.opened_at) AS begins
  FROM chat_sessions s JOIN guardians g ON g.id = s.guardian_id
), paid AS (
  SELECT user_id AS id, date_trunc('month', confirmed_at) AS begins, sum(amount_usd) AS usd
  FROM payments WHERE status = 'confirmed' GROUP BY ALL
), runs AS (
  SELECT g.user_id AS id, date_trunc('month', r.created_at) AS begins, sum(r.cost_usd) AS usd
  FROM (SELECT DISTINCT id, session_id, created_at, cost_usd FROM ai_model_runs) r
  JOIN chat_sessions s ON s.id = r.session_id JOIN guardians g ON g.id = s.guardian_id GROUP BY ALL
)
SELECT cohort, month_no, count(*), count(v.id), CAST(coalesce(sum(p.usd), 0) AS DOUBLE), CAST(coalesce(sum(r.usd), 0) AS DOUBLE)
FROM grid LEFT JOIN visits v USING (id, begins) LEFT JOIN paid p USING (id, begins) LEFT JOIN runs r USING (id, begins)
GROUP BY cohort, month_no
