-- Last message of a role other than the family, per session, stripped.
SELECT cs.id AS session_id,
       coalesce(regexp_replace((SELECT m.content FROM messages m WHERE m.session_id = cs.id
                                  AND (m.sender_role IS NULL OR m.sender_role NOT IN ('user', 'guardian'))
                                ORDER BY m.created_at DESC, m.id DESC LIMIT 1),
                               '^\s+|\s+$', '', 'g'), '') AS guidance
FROM chat_sessions cs
