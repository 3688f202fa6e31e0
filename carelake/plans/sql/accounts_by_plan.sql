-- Live guardian accounts as premium (any confirmed payment) or free.
SELECT CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.user_id = u.id AND p.status = 'confirmed')
            THEN 'premium' ELSE 'free' END AS plan, count(*) AS value
FROM users u WHERE role = 'guardian' AND deleted_at IS NULL GROUP BY 1
