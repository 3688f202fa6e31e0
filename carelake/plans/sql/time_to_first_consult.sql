-- Mean whole minutes from account creation to the first session.
WITH f AS (SELECT guardian_id, min(opened_at) AS first FROM chat_sessions WHERE opened_at IS NOT NULL GROUP BY 1)
SELECT round_even(avg(date_sub('minute', u.created_at, f.first)), 1) AS minutes_avg
FROM guardians g JOIN users u ON u.id = g.user_id JOIN f ON f.guardian_id = g.id
