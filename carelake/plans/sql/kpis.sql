-- Top-line key figures; "this month" starts at 2025-12-01 with no upper bound.
SELECT
  (SELECT count(*) FROM users WHERE status = 'active') AS active_guardians,
  (SELECT count(*) FROM dependents) AS registered_children,
  (SELECT count(*) FROM chat_sessions WHERE opened_at >= TIMESTAMP '2025-12-01 00:00:00') AS sessions_this_month,
  round_even((SELECT count(DISTINCT user_id) FROM payments WHERE status = 'confirmed')
             / greatest((SELECT count(*) FROM users), 1) * 100, 1) AS premium_conversion,
  CAST(coalesce(round_even((SELECT avg(feedback_score) FROM chat_sessions) / 5 * 100, 0), 0) AS BIGINT) AS csat,
  (SELECT count(*) FROM chat_sessions cs JOIN classification cl ON cl.id = cs.classification_id
    WHERE cl.name = 'emergencia') AS emergencies_detected,
  (SELECT count(*) FROM chat_sessions WHERE hospital_id IS NOT NULL
     OR strip_accents(lower(appointment_type)) = 'presencial') AS in_person_referrals,
  CAST(coalesce((SELECT sum(amount_usd) FROM payments WHERE status = 'confirmed'
                  AND confirmed_at >= TIMESTAMP '2025-12-01 00:00:00'), 0) AS DOUBLE) AS revenue_this_month
