-- Guardians per stored country, grouped ignoring case and accents.
WITH l AS (SELECT coalesce(nullif(country, ''), 'Sin definir') AS label FROM guardians)
SELECT min(label) AS name, count(*) AS value FROM l GROUP BY strip_accents(lower(label))
