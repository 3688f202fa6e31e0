-- Households by transitive closure over shared children (a test statement: it expands all pairs).
WITH RECURSIVE e AS (SELECT DISTINCT guardian_id AS g, dependent_id AS d FROM guardian_dependent),
step AS (SELECT DISTINCT a.g AS src, b.g AS dst FROM e a JOIN e b ON a.d = b.d),
reach(src, dst) AS (
  SELECT id, id FROM guardians
  UNION
  SELECT r.src, s.dst FROM reach r JOIN step s ON s.src = r.dst)
SELECT src AS guardian_id, min(dst) FILTER (WHERE dst IN (SELECT id FROM guardians)) AS group_id,
       count(DISTINCT dst) FILTER (WHERE dst IN (SELECT id FROM guardians)) AS group_size
FROM reach GROUP BY src
