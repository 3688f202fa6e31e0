-- Sessions per month of opening with that month's confirmed payments.
WITH m AS (
  SELECT CAST(year(opened_at) AS INTEGER) AS year, CAST(month(opened_at) AS INTEGER) AS month, count(*) AS sessions
  FROM chat_sessions WHERE opened_at IS NOT NULL GROUP BY 1, 2)
SELECT year, month, strftime(make_date(year, month, 1), '%b') AS label, sessions,
       (SELECT count(*) FROM payments p WHERE p.status = 'confirmed'
          AND year(p.confirmed_at) = m.year AND month(p.confirmed_at) = m.month) AS premium
FROM m
