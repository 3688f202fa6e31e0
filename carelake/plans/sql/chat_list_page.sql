-- Page 2 (rows 21-40) of home-derived sessions opened from 2025-01-01 to 2025-09-30, newest first.
WITH c AS (
  SELECT cs.id AS session_id, row_number() OVER (ORDER BY cs.opened_at DESC, cs.id) AS position
  FROM chat_sessions cs JOIN guardians g ON g.id = cs.guardian_id JOIN users u ON u.id = g.user_id
  JOIN classification cl ON cl.id = cs.classification_id
  WHERE cl.name = 'general' AND cs.opened_at >= TIMESTAMP '2025-01-01 00:00:00'
    AND cs.opened_at < TIMESTAMP '2025-10-01 00:00:00'),
m AS (SELECT DISTINCT * FROM messages WHERE session_id IN (SELECT session_id FROM c WHERE position BETWEEN 21 AND 40)),
a AS (SELECT message_id, list(flag_type ORDER BY flag_type) AS alerts FROM message_flags GROUP BY message_id),
t AS (
  SELECT m.session_id,
         list({'role': CASE WHEN m.sender_role IN ('user', 'guardian') THEN 'guardian'
                            WHEN m.sender_role IN ('assistant', 'bot') THEN 'bot' ELSE 'system' END,
               'text': m.content, 'time': m.created_at,
               'type': coalesce(nullif(m.content_type, ''), 'text'),
               'alerts': coalesce(a.alerts, CAST([] AS VARCHAR[]))} ORDER BY m.created_at, m.id) AS messages
  FROM m LEFT JOIN a ON a.message_id = m.id GROUP BY m.session_id)
SELECT c.session_id, c.position, (SELECT count(*) FROM c) AS total,
       CAST(ceil((SELECT count(*) FROM c) / 20) AS BIGINT) AS total_pages,
       coalesce(t.messages, []) AS messages
FROM c LEFT JOIN t ON t.session_id = c.session_id WHERE c.position BETWEEN 21 AND 40
