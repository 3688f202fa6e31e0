-- Guardians with a session in the 30 days before 2025-12-01 (exact; the job's estimate is exact when small).
WITH a AS (SELECT count(DISTINCT guardian_id) AS n FROM chat_sessions
           WHERE opened_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY),
g AS (SELECT count(*) AS n FROM guardians)
SELECT a.n AS active_guardians, g.n AS accounts,
       CASE WHEN g.n > 0 THEN round_even(a.n / g.n * 100, 1) ELSE 0.0 END AS active_account_rate
FROM a, g
