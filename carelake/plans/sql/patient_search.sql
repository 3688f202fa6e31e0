-- Patient rows whose child or guardian name contains 'mar', by child name.
SELECT d.id AS dependent_id, g.id AS guardian_id, d.full_name AS name, g.full_name AS guardian,
       row_number() OVER (ORDER BY strip_accents(lower(d.full_name)) NULLS FIRST, d.id, g.id) AS position
FROM guardian_dependent gd JOIN dependents d ON d.id = gd.dependent_id
JOIN guardians g ON g.id = gd.guardian_id JOIN users u ON u.id = g.user_id
WHERE strip_accents(lower(d.full_name)) LIKE '%mar%' OR strip_accents(lower(g.full_name)) LIKE '%mar%'
