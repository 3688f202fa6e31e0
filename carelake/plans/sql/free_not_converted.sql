-- Live guardian accounts that used free sessions and never paid.
SELECT count(*) AS value FROM users u
WHERE role = 'guardian' AND deleted_at IS NULL AND free_sessions_used > 0
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.user_id = u.id AND p.status = 'confirmed')
