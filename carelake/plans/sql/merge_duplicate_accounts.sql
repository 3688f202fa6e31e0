WITH live AS (
  SELECT u.id, lower(trim(email, E' \t\n\r')) AS mail, created_at FROM users u
  WHERE role = 'guardian' AND deleted_at IS NULL AND trim(email, E' \t\n\r') <> '' AND EXISTS (FROM guardians g WHERE g.user_id = u.id)
), retired AS (
  SELECT id, first_value(id) OVER (PARTITION BY mail ORDER BY created_at, id) AS survivor FROM live
)
SELECT id, survivor,
  (SELECT count(DISTINCT dependent_id) FROM guardian_dependent WHERE guardian_id IN (SELECT g.id FROM guardians g WHERE g.user_id = r.id)),
  (SELECT count(*) FROM chat_sessions s JOIN guardians g ON g.id = s.guardian_id WHERE g.user_id = r.id),
  (SELECT count(*) FROM payments p WHERE p.user_id = r.id)
FROM retired r WHERE id <> survivor
