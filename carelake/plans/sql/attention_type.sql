-- In-person referrals against virtual care.
WITH s AS (SELECT count(*) AS total,
                  count(*) FILTER (WHERE hospital_id IS NOT NULL
                                   OR strip_accents(lower(appointment_type)) = 'presencial') AS in_person
           FROM chat_sessions)
SELECT 'virtual' AS type, total - in_person AS value FROM s
UNION ALL SELECT 'in_person', in_person FROM s
