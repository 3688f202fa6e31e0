-- First page of 20 guardians of non-deleted users matching 'perez', alphabetical.
WITH c AS (
  SELECT g.id AS guardian_id, g.full_name AS name,
         row_number() OVER (ORDER BY strip_accents(lower(g.full_name)) NULLS FIRST, g.id) AS position
  FROM guardians g JOIN users u ON u.id = g.user_id
  WHERE u.deleted_at IS NULL
    AND (strip_accents(lower(g.full_name)) LIKE '%perez%' OR strip_accents(lower(u.phone_number)) LIKE '%perez%'
         OR strip_accents(lower(u.email)) LIKE '%perez%'))
SELECT guardian_id, name, position, (SELECT count(*) FROM c) AS total,
       CAST(ceil((SELECT count(*) FROM c) / 20) AS BIGINT) AS total_pages
FROM c WHERE position <= 20
