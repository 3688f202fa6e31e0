-- Live guardian accounts per month of registration.
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS value
FROM users WHERE role = 'guardian' AND deleted_at IS NULL GROUP BY 1
