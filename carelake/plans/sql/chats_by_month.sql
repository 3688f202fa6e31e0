-- Sessions per month of opening, NULL month kept.
SELECT strftime(opened_at, '%Y-%m') AS month, count(*) AS value FROM chat_sessions GROUP BY 1
