-- Per session with messages: the transcript ordered by time then id, with roles, types and alerts.
WITH m AS (SELECT DISTINCT * FROM messages WHERE session_id IN (SELECT id FROM chat_sessions)),
a AS (SELECT message_id, list(flag_type ORDER BY flag_type) AS alerts FROM message_flags GROUP BY message_id)
SELECT m.session_id,
       list({'role': CASE WHEN m.sender_role IN ('user', 'guardian') THEN 'guardian'
                          WHEN m.sender_role IN ('assistant', 'bot') THEN 'bot' ELSE 'system' END,
             'text': m.content, 'time': m.created_at,
             'type': coalesce(nullif(m.content_type, ''), 'text'),
             'alerts': coalesce(a.alerts, CAST([] AS VARCHAR[]))} ORDER BY m.created_at, m.id) AS messages
FROM m LEFT JOIN a ON a.message_id = m.id
GROUP BY m.session_id
