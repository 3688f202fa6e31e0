-- Children per month of registration.
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS value FROM dependents GROUP BY 1
