-- Session states and means per guardian account.
WITH s AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE status = 'active') AS open,
         count(*) FILTER (WHERE status = 'closed') AS closed,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.session_id = cs.id
                                            AND lower(m.sender_role) IN ('bot', 'assistant'))) AS abandoned,
         count(*) FILTER (WHERE (SELECT name FROM classification cl WHERE cl.id = cs.classification_id) = 'emergencia') AS em
  FROM chat_sessions cs),
g AS (SELECT count(*) AS n FROM guardians)
SELECT total, open, closed, abandoned,
       CASE WHEN g.n > 0 THEN round_even(total / g.n, 2) ELSE 0.0 END AS per_account_avg,
       CASE WHEN g.n > 0 THEN round_even(em / g.n, 2) ELSE 0.0 END AS emergencies_per_account_avg
FROM s, g
