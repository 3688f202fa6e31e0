-- Children per age band on 2025-12-01.
WITH a AS (
  SELECT CASE WHEN birthday IS NULL THEN NULL
              ELSE 2025 - year(birthday) - CASE WHEN (12 < month(birthday)) OR (12 = month(birthday) AND 1 < day(birthday))
                                                THEN 1 ELSE 0 END END AS age
  FROM dependents),
b AS (SELECT CASE WHEN age < 1 THEN '0-1' WHEN age < 3 THEN '1-2' WHEN age < 6 THEN '3-5'
                  WHEN age < 12 THEN '6-11' ELSE '12+' END AS bucket FROM a)
SELECT bucket, count(*) AS value,
       CAST(CASE bucket WHEN '0-1' THEN 1 WHEN '1-2' THEN 2 WHEN '3-5' THEN 3 WHEN '6-11' THEN 4 ELSE 5 END AS INTEGER) AS position
FROM b GROUP BY bucket
