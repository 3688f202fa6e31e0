-- Monthly derivation counts for months with classified sessions.
SELECT strftime(cs.opened_at, '%Y-%m') AS month,
       count(*) FILTER (WHERE cl.name = 'general') AS home,
       count(*) FILTER (WHERE cl.name = 'urgente') AS appointment,
       count(*) FILTER (WHERE cl.name = 'emergencia') AS emergency
FROM chat_sessions cs JOIN classification cl ON cl.id = cs.classification_id GROUP BY 1
