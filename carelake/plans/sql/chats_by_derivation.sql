-- Classified sessions per derivation with their share of all sessions.
SELECT CASE cl.name WHEN 'general' THEN 'home' WHEN 'urgente' THEN 'appointment' WHEN 'emergencia' THEN 'emergency'
            ELSE cl.name END AS type,
       count(*) AS value,
       round_even(count(*) / (SELECT count(*) FROM chat_sessions) * 100, 1) AS percent
FROM chat_sessions cs JOIN classification cl ON cl.id = cs.classification_id GROUP BY cl.name
