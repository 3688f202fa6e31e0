-- Sessions with a technical failure and their share.
SELECT count(*) FILTER (WHERE tech_failure) AS sessions,
       CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE tech_failure) / count(*) * 100, 2)
            ELSE 0.0 END AS rate
FROM chat_sessions
