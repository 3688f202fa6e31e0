-- First informative family message per session (more than 3 words, not all greetings), stripped.
WITH m AS (
  SELECT session_id, id, created_at, coalesce(content, '') AS content,
         list_filter(string_split(regexp_replace(lower(coalesce(content, '')), '[^\p{L}\p{N}_ ]+', ' ', 'g'), ' '),
                     lambda w: w <> '') AS words
  FROM messages WHERE sender_role IN ('user', 'guardian')),
f AS (
  SELECT session_id,
         arg_min(content, (NOT (len(words) > 3 AND NOT list_bool_and(list_transform(words, lambda w: list_contains(
           ['hola', 'holaa', 'holaaa', 'buenas', 'buenos', 'dias', 'días', 'tardes', 'noches', 'hey', 'saludos',
            'que', 'tal', 'buen', 'dia', 'día'], w)))), created_at, id)) AS reason
  FROM m GROUP BY session_id)
SELECT cs.id AS session_id, coalesce(regexp_replace(f.reason, '^\s+|\s+$', '', 'g'), '') AS reason
FROM chat_sessions cs LEFT JOIN f ON f.session_id = cs.id
