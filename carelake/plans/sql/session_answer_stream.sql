-- Per session of the message table: distinct messages, family messages, answered flag, first and last times.
WITH m AS (SELECT DISTINCT * FROM messages)
SELECT session_id, count(*) AS messages,
       count(*) FILTER (WHERE sender_role IN ('user', 'guardian')) AS family_messages,
       bool_or(coalesce(lower(sender_role) IN ('bot', 'assistant'), false)) AS answered,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM m GROUP BY session_id
