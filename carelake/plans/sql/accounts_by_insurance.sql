-- Guardians per insurer name, grouped ignoring case and accents.
WITH l AS (
  SELECT coalesce((SELECT ic.name FROM insurance_companies ic
                   WHERE ic.id = g.insurance_company_id AND g.insurance_company_id <> 0), 'Sin seguro') AS label
  FROM guardians g)
SELECT min(label) AS name, count(*) AS value FROM l GROUP BY strip_accents(lower(label))
