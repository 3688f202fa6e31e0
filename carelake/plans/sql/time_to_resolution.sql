-- Mean whole minutes from opening to closing of resolved sessions.
SELECT round_even(avg(date_sub('minute', opened_at, closed_at)), 1) AS minutes_avg
FROM chat_sessions WHERE closed_at IS NOT NULL AND opened_at IS NOT NULL
  AND lower(fsm_state) IN ('resolved', 'closed_user')
