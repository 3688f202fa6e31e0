-- Per guardian, its children sorted by name then id, with clinical basics and the child's insurer.
WITH kids AS (
  SELECT gd.guardian_id, d.id, d.full_name AS name, d.birthday AS birth_date, d.id_number, d.school,
         CASE d.blood_type WHEN 'a_pos' THEN 'A+' WHEN 'a_neg' THEN 'A-' WHEN 'b_pos' THEN 'B+' WHEN 'b_neg' THEN 'B-'
              WHEN 'ab_pos' THEN 'AB+' WHEN 'ab_neg' THEN 'AB-' WHEN 'o_pos' THEN 'O+' WHEN 'o_neg' THEN 'O-' END AS blood_type,
         CAST(d.weight_kg AS DOUBLE) AS weight_kg,
         list_filter(list_transform(string_split(coalesce(d.known_conditions, ''), ';'),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS conditions,
         list_filter(list_transform(string_split(coalesce(d.allergies, ''), ';'),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS allergies,
         CASE WHEN coalesce(d.insurance_company_id, 0) <> 0 THEN
           {'id': d.insurance_company_id,
            'name': (SELECT ic.name FROM insurance_companies ic WHERE ic.id = d.insurance_company_id),
            'policy_number': nullif(d.policy_number, '')} END AS insurance
  FROM guardian_dependent gd JOIN dependents d ON d.id = gd.dependent_id)
SELECT g.id AS guardian_id,
       coalesce((SELECT list({'id': k.id, 'name': k.name, 'birth_date': k.birth_date, 'id_number': k.id_number,
                              'school': k.school, 'blood_type': k.blood_type, 'weight_kg': k.weight_kg,
                              'conditions': k.conditions, 'allergies': k.allergies, 'insurance': k.insurance}
                             ORDER BY k.name, k.id)
                 FROM kids k WHERE k.guardian_id = g.id), []) AS children
FROM guardians g
