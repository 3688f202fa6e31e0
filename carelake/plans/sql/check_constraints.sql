-- Duplicate keys, NULL keys and broken references, one row per offending value.
WITH keyed AS (
  SELECT 'users' t, id v FROM users UNION ALL SELECT 'guardians', id FROM guardians
  UNION ALL SELECT 'dependents', id FROM dependents UNION ALL SELECT 'chat_sessions', id FROM chat_sessions
  UNION ALL SELECT 'messages', id FROM messages UNION ALL SELECT 'payments', id FROM payments
  UNION ALL SELECT 'ai_model_runs', CAST(id AS VARCHAR) FROM ai_model_runs
  UNION ALL SELECT 'classification', CAST(id AS VARCHAR) FROM classification
  UNION ALL SELECT 'subscription_plans', id FROM subscription_plans
  UNION ALL SELECT 'insurance_companies', CAST(id AS VARCHAR) FROM insurance_companies),
refs AS (
  SELECT 'guardians' t, 'user_id' c, user_id v, user_id IN (SELECT id FROM users) ok FROM guardians
  UNION ALL SELECT 'payments', 'user_id', user_id, user_id IN (SELECT id FROM users) FROM payments
  UNION ALL SELECT 'chat_sessions', 'reviewed_by', reviewed_by, reviewed_by IN (SELECT id FROM users) FROM chat_sessions
  UNION ALL SELECT 'chat_sessions', 'guardian_id', guardian_id, guardian_id IN (SELECT id FROM guardians) FROM chat_sessions
  UNION ALL SELECT 'guardian_dependent', 'guardian_id', guardian_id, guardian_id IN (SELECT id FROM guardians) FROM guardian_dependent
  UNION ALL SELECT 'chat_sessions', 'dependent_id', dependent_id, dependent_id IN (SELECT id FROM dependents) FROM chat_sessions
  UNION ALL SELECT 'guardian_dependent', 'dependent_id', dependent_id, dependent_id IN (SELECT id FROM dependents) FROM guardian_dependent
  UNION ALL SELECT 'chat_sessions', 'classification_id', CAST(classification_id AS VARCHAR),
                   classification_id IN (SELECT id FROM classification) FROM chat_sessions
  UNION ALL SELECT 'messages', 'session_id', session_id, session_id IN (SELECT id FROM chat_sessions) FROM messages
  UNION ALL SELECT 'ai_model_runs', 'session_id', session_id, session_id IN (SELECT id FROM chat_sessions) FROM ai_model_runs
  UNION ALL SELECT 'message_flags', 'message_id', message_id, message_id IN (SELECT id FROM messages) FROM message_flags
  UNION ALL SELECT 'payments', 'plan_id', plan_id, plan_id IN (SELECT id FROM subscription_plans) FROM payments
  UNION ALL SELECT 'guardians', 'insurance_company_id', CAST(insurance_company_id AS VARCHAR),
                   insurance_company_id = 0 OR insurance_company_id IN (SELECT id FROM insurance_companies) FROM guardians
  UNION ALL SELECT 'dependents', 'insurance_company_id', CAST(insurance_company_id AS VARCHAR),
                   insurance_company_id = 0 OR insurance_company_id IN (SELECT id FROM insurance_companies) FROM dependents)
SELECT t AS table_name, 'id' AS column_name, 'duplicate_key' AS violation, v AS value, count(*) AS rows
FROM keyed WHERE v IS NOT NULL GROUP BY t, v HAVING count(*) > 1
UNION ALL
SELECT t, 'id', 'null_key', NULL, count(*) FROM keyed WHERE v IS NULL GROUP BY t
UNION ALL
SELECT t, c, 'broken_reference', v, count(*) FROM refs WHERE v IS NOT NULL AND NOT ok GROUP BY t, c, v
