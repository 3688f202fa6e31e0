-- Active insurers, alphabetical ignoring case and accents.
SELECT id, name, CAST(row_number() OVER (ORDER BY strip_accents(lower(name)), id) AS INTEGER) AS rank
FROM insurance_companies WHERE active
