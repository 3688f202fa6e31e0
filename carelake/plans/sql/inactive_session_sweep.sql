-- Open sessions idle for more than 30 minutes on 2025-12-01.
WITH s AS (
  SELECT cs.id AS session_id,
         coalesce((SELECT max(m.created_at) FROM messages m WHERE m.session_id = cs.id
                     AND m.created_at <= TIMESTAMP '2025-12-01 00:00:00'), cs.opened_at) AS last_activity
  FROM chat_sessions cs WHERE cs.status = 'active')
SELECT session_id, last_activity,
       date_sub('minute', last_activity, TIMESTAMP '2025-12-01 00:00:00') AS idle_minutes
FROM s WHERE last_activity IS NOT NULL
  AND last_activity < TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 MINUTE
