-- Identification block per child: the primary (else lowest-id) guardian with an existing user.
WITH link AS (
  SELECT gd.dependent_id, arg_min(gd.guardian_id, (NOT gd.is_primary, gd.guardian_id)) AS guardian_id
  FROM guardian_dependent gd JOIN guardians g ON g.id = gd.guardian_id JOIN users u ON u.id = g.user_id
  GROUP BY gd.dependent_id)
SELECT d.id AS dependent_id, d.full_name AS name, d.birthday AS birth_date,
       CAST(CASE WHEN d.birthday IS NULL THEN 0
            ELSE 2025 - year(d.birthday) - CASE WHEN 12 < month(d.birthday) OR (12 = month(d.birthday) AND 1 < day(d.birthday))
                                                THEN 1 ELSE 0 END END AS INTEGER) AS age,
       d.id_number, CAST(d.weight_kg AS DOUBLE) AS weight_kg,
       CASE d.blood_type WHEN 'a_pos' THEN 'A+' WHEN 'a_neg' THEN 'A-' WHEN 'b_pos' THEN 'B+' WHEN 'b_neg' THEN 'B-'
            WHEN 'ab_pos' THEN 'AB+' WHEN 'ab_neg' THEN 'AB-' WHEN 'o_pos' THEN 'O+' WHEN 'o_neg' THEN 'O-' END AS blood_type,
       d.school,
       (SELECT ic.name FROM insurance_companies ic WHERE ic.id = coalesce(d.insurance_company_id, g.insurance_company_id))
         AS insurance,
       d.policy_number,
       coalesce(nullif(d.allergies, ''), 'Ninguna referida') AS allergies,
       coalesce(nullif(d.known_conditions, ''), 'Ninguna referida') AS known_conditions,
       g.id AS guardian_id, g.full_name AS guardian_name, g.id_number AS guardian_id_number,
       CASE g.relationship_type WHEN 'madre' THEN 'Madre' WHEN 'padre' THEN 'Padre' WHEN 'tutor' THEN 'Tutor/a'
            WHEN 'abuelo' THEN 'Abuelo/a' WHEN 'otro' THEN 'Otro' END AS relationship,
       u.phone_number AS phone, g.account_code, g.address,
       nullif(concat_ws(' · ', nullif(g.city, ''), nullif(g.province, '')), '') AS city_province
FROM dependents d JOIN link ON link.dependent_id = d.id
JOIN guardians g ON g.id = link.guardian_id JOIN users u ON u.id = g.user_id
