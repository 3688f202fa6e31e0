WITH s AS (
  SELECT c.id, dependent_id, opened_at, name, list_position(['general', 'urgente', 'emergencia'], name) AS severity
  FROM chat_sessions c JOIN classification k ON k.id = c.classification_id
  WHERE name IN ('general', 'urgente', 'emergencia') AND dependent_id IS NOT NULL AND opened_at IS NOT NULL
)
SELECT a.id, a.dependent_id, a.name, b.id, b.name, date_sub('minute', a.opened_at, b.opened_at)
FROM s a JOIN s b ON a.dependent_id = b.dependent_id AND b.severity > a.severity
  AND b.opened_at > a.opened_at AND b.opened_at <= a.opened_at + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.opened_at, b.id) = 1
