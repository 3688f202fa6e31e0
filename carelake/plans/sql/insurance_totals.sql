-- Sessions and emergencies of existing guardians opened in the first half of 2025.
SELECT count(*) AS consultations,
       count(*) FILTER (WHERE (SELECT name FROM classification cl WHERE cl.id = cs.classification_id) = 'emergencia')
         AS emergencies
FROM chat_sessions cs JOIN guardians g ON g.id = cs.guardian_id
WHERE cs.opened_at >= TIMESTAMP '2025-01-01 00:00:00' AND cs.opened_at < TIMESTAMP '2025-07-01 00:00:00'
