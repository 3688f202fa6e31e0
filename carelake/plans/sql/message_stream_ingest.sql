-- One row per distinct message (redeliveries are exact copies).
SELECT DISTINCT id, session_id, sender_role, content, content_type, created_at FROM messages
