-- Guardians per gender, NULL merged into 'prefiere_no_decir'.
WITH l AS (SELECT coalesce(gender, 'prefiere_no_decir') AS label FROM guardians)
SELECT min(label) AS name, count(*) AS value FROM l GROUP BY strip_accents(lower(label))
