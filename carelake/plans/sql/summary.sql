-- Headline dashboard figures, stated with correlated EXISTS subqueries.
WITH acc AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE u.status = 'active') AS active,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM payments p WHERE p.user_id = u.id AND p.status = 'confirmed')) AS premium
  FROM users u WHERE u.role = 'guardian' AND u.deleted_at IS NULL),
rev AS (SELECT coalesce(sum(amount_usd), 0) AS v FROM payments WHERE status = 'confirmed'),
ses AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM messages m WHERE m.session_id = cs.id
                                        AND lower(m.sender_role) IN ('bot', 'assistant'))) AS completed,
         avg(feedback_score) AS csat
  FROM chat_sessions cs),
em AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE cs.er_confirmed IS NOT NULL) AS answered,
         count(*) FILTER (WHERE cs.er_confirmed) AS confirmed
  FROM chat_sessions cs JOIN classification cl ON cl.id = cs.classification_id WHERE cl.name = 'emergencia')
SELECT acc.total AS accounts_total, acc.active AS accounts_active, acc.premium AS accounts_premium,
       acc.total - acc.premium AS accounts_free,
       CASE WHEN acc.total > 0 THEN round_even(acc.premium / acc.total * 100, 1) ELSE 0.0 END AS conversion_rate,
       CAST(rev.v AS DOUBLE) AS revenue_usd,
       round_even(ses.csat / 5 * 100, 1) AS csat,
       ses.total AS sessions, ses.total - ses.completed AS abandoned,
       CASE WHEN ses.total > 0 THEN round_even(ses.completed / ses.total * 100, 1) ELSE 0.0 END AS session_completion_rate,
       em.n AS red_flags_to_emergency,
       CASE WHEN ses.total > 0 THEN round_even(em.n / ses.total * 100, 1) ELSE 0.0 END AS red_flag_rate,
       em.answered AS er_answered, em.confirmed AS er_confirmed,
       CASE WHEN em.answered > 0 THEN round_even(em.confirmed / em.answered * 100, 1) END AS reported_er_rate
FROM acc, rev, ses, em
