-- Numbered consultations per known child with conduct, flags, review fields, reason and guidance.
WITH fam AS (
  SELECT session_id, id, created_at, coalesce(content, '') AS content,
         list_filter(string_split(regexp_replace(lower(coalesce(content, '')), '[^\p{L}\p{N}_ ]+', ' ', 'g'), ' '),
                     lambda w: w <> '') AS words
  FROM messages WHERE sender_role IN ('user', 'guardian')),
reason AS (
  SELECT session_id,
         regexp_replace(arg_min(content, (NOT (len(words) > 3 AND NOT list_bool_and(list_transform(words, lambda w: list_contains(
           ['hola', 'holaa', 'holaaa', 'buenas', 'buenos', 'dias', 'días', 'tardes', 'noches', 'hey', 'saludos',
            'que', 'tal', 'buen', 'dia', 'día'], w)))), created_at, id)), '^\s+|\s+$', '', 'g') AS r
  FROM fam GROUP BY session_id),
guidance AS (
  SELECT session_id, regexp_replace(arg_max(coalesce(content, ''), (created_at, id)), '^\s+|\s+$', '', 'g') AS g
  FROM messages WHERE sender_role IS NULL OR sender_role NOT IN ('user', 'guardian') GROUP BY session_id),
flags AS (
  SELECT m.session_id, array_to_string(list_transform(list_sort(list_distinct(list(mf.flag_type))), lambda x: CASE x
         WHEN 'dificultad_respiratoria' THEN 'Dificultad respiratoria' WHEN 'fiebre_alta' THEN 'Fiebre alta'
         WHEN 'convulsion' THEN 'Convulsión' WHEN 'deshidratacion' THEN 'Deshidratación'
         WHEN 'sangrado' THEN 'Sangrado' WHEN 'letargo' THEN 'Letargo / decaimiento' ELSE x END), ', ') AS labels
  FROM message_flags mf JOIN messages m ON m.id = mf.message_id GROUP BY m.session_id),
s AS (
  SELECT cs.*, cl.name AS cls, u.full_name AS reviewer,
         trim(regexp_replace(coalesce(reason.r, ''), '\s+', ' ', 'g')) AS r1,
         trim(regexp_replace(coalesce(guidance.g, ''), '\s+', ' ', 'g')) AS g1,
         flags.labels
  FROM chat_sessions cs
  LEFT JOIN classification cl ON cl.id = cs.classification_id
  LEFT JOIN users u ON u.id = cs.reviewed_by
  LEFT JOIN reason ON reason.session_id = cs.id LEFT JOIN guidance ON guidance.session_id = cs.id
  LEFT JOIN flags ON flags.session_id = cs.id
  WHERE cs.dependent_id IN (SELECT id FROM dependents))
SELECT dependent_id, id AS session_id,
       CAST(row_number() OVER (PARTITION BY dependent_id ORDER BY opened_at NULLS FIRST, id) AS INTEGER) AS number,
       opened_at,
       CASE cls WHEN 'general' THEN 'Manejo en casa' WHEN 'urgente' THEN 'Consulta médica'
                WHEN 'emergencia' THEN 'Urgencias' ELSE 'Sin clasificar' END AS conduct,
       coalesce(labels, '') AS flags,
       coalesce(doctor_note <> '', false) AS reviewed, doctor_note, reviewer, reviewed_at,
       coalesce(tech_failure, false) AS tech_failure,
       nullif(summary, '') AS summary,
       CASE WHEN nullif(summary, '') IS NULL THEN nullif(CASE WHEN length(r1) <= 900 THEN r1
            ELSE CASE WHEN contains(substring(r1, 1, 900), ' ') THEN regexp_replace(substring(r1, 1, 900), ' [^ ]*$', '')
                      ELSE substring(r1, 1, 900) END || '…' END, '') END AS reason,
       CASE WHEN nullif(summary, '') IS NULL THEN nullif(CASE WHEN length(g1) <= 1400 THEN g1
            ELSE CASE WHEN contains(substring(g1, 1, 1400), ' ') THEN regexp_replace(substring(g1, 1, 1400), ' [^ ]*$', '')
                      ELSE substring(g1, 1, 1400) END || '…' END, '') END AS guidance
FROM s
