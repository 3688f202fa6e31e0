-- Shares of guardian accounts active in 30 days and idle for 60 days.
WITH g AS (SELECT count(*) AS n FROM guardians),
a AS (SELECT count(DISTINCT guardian_id) AS n FROM chat_sessions
      WHERE opened_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY),
c AS (SELECT count(*) AS n FROM guardians gg WHERE NOT EXISTS (
        SELECT 1 FROM chat_sessions cs WHERE cs.guardian_id = gg.id
          AND cs.opened_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 60 DAY))
SELECT CASE WHEN g.n > 0 THEN round_even(a.n / g.n * 100, 1) ELSE 0.0 END AS active_account_rate,
       CASE WHEN g.n > 0 THEN round_even(c.n / g.n * 100, 1) ELSE 0.0 END AS churn_rate
FROM g, a, c
