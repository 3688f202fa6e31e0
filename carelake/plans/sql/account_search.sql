-- Live guardian accounts whose name, account code or phone contains '0001', newest first.
SELECT g.id AS guardian_id, g.account_code, u.phone_number AS phone,
       row_number() OVER (ORDER BY u.created_at DESC, g.id) AS position
FROM guardians g JOIN users u ON u.id = g.user_id
WHERE u.role = 'guardian' AND u.deleted_at IS NULL
  AND (strip_accents(lower(g.full_name)) LIKE '%0001%' OR strip_accents(lower(g.account_code)) LIKE '%0001%'
       OR strip_accents(lower(u.phone_number)) LIKE '%0001%')
