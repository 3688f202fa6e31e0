-- Distinct users with a confirmed payment over all users (exact; the job's estimate is exact when small).
WITH p AS (SELECT count(DISTINCT user_id) AS n FROM payments WHERE status = 'confirmed'),
u AS (SELECT count(*) AS n FROM users)
SELECT p.n AS payers, u.n AS users, CASE WHEN u.n > 0 THEN round_even(p.n / u.n * 100, 1) ELSE 0.0 END AS premium_conversion
FROM p, u
