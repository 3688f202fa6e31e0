WITH said AS (
  SELECT DISTINCT id, session_id, created_at, sender_role IN ('user', 'guardian') AS family FROM messages
  WHERE sender_role IN ('user', 'guardian') OR lower(sender_role) IN ('bot', 'assistant')
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at, id)
          - row_number() OVER (PARTITION BY session_id, family ORDER BY created_at, id) AS run,
         min(CASE WHEN NOT family THEN created_at END) OVER (
           PARTITION BY session_id ORDER BY created_at, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS reply
  FROM said
), turns AS (
  SELECT min(created_at) AS began, min(reply) AS replied FROM runs WHERE family GROUP BY session_id, run
), waits AS (
  SELECT strftime(began, '%Y-%m') AS month, date_diff('microsecond', began, replied) / 1e6 AS wait FROM turns
)
SELECT month, count(*), count(wait), round_even(100.0 * count(wait) / count(*), 1),
       percentile_disc(0.5) WITHIN GROUP (ORDER BY wait), percentile_disc(0.95) WITHIN GROUP (ORDER BY wait)
FROM waits GROUP BY month
