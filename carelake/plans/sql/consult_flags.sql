-- Distinct red-flag codes per session, sorted, with their Spanish labels joined for display.
WITH c AS (
  SELECT m.session_id, list_sort(list_distinct(list(mf.flag_type))) AS codes
  FROM message_flags mf JOIN messages m ON m.id = mf.message_id GROUP BY m.session_id)
SELECT session_id, codes,
       array_to_string(list_transform(codes, lambda x: CASE x
         WHEN 'dificultad_respiratoria' THEN 'Dificultad respiratoria' WHEN 'fiebre_alta' THEN 'Fiebre alta'
         WHEN 'convulsion' THEN 'Convulsión' WHEN 'deshidratacion' THEN 'Deshidratación'
         WHEN 'sangrado' THEN 'Sangrado' WHEN 'letargo' THEN 'Letargo / decaimiento' ELSE x END), ', ') AS labels
FROM c
