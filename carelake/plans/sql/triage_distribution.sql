-- Classified sessions per level in the order General, Urgent, Emergency, then other names.
WITH c AS (SELECT cl.name, count(*) AS value
           FROM chat_sessions cs JOIN classification cl ON cl.id = cs.classification_id GROUP BY cl.name)
SELECT CASE name WHEN 'general' THEN 'General' WHEN 'urgente' THEN 'Urgent' WHEN 'emergencia' THEN 'Emergency'
            ELSE upper(substring(name, 1, 1)) || lower(substring(name, 2)) END AS level,
       value,
       CAST(row_number() OVER (ORDER BY CASE name WHEN 'general' THEN 1 WHEN 'urgente' THEN 2
                                                  WHEN 'emergencia' THEN 3 ELSE 4 END, name) AS INTEGER) AS position
FROM c
