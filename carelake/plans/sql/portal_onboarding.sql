-- Guardians of non-deleted users still without a portal password, alphabetical.
SELECT g.id AS guardian_id, g.full_name AS name, u.phone_number AS phone,
       coalesce(starts_with(lower(u.password_hash), 'pbkdf2'), false) AS has_password,
       row_number() OVER (ORDER BY strip_accents(lower(g.full_name)) NULLS FIRST, g.id) AS position
FROM guardians g JOIN users u ON u.id = g.user_id
WHERE u.deleted_at IS NULL AND u.password_hash IS NOT NULL AND NOT starts_with(lower(u.password_hash), 'pbkdf2')
