-- Rows read, written and quarantined per table when ingesting the raw extract.
SELECT 'users' AS table_name,
       (SELECT count(*) FROM users) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM users) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM users WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM users) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'guardians' AS table_name,
       (SELECT count(*) FROM guardians) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM guardians) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM guardians WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM guardians) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'dependents' AS table_name,
       (SELECT count(*) FROM dependents) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM dependents) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM dependents WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM dependents) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'chat_sessions' AS table_name,
       (SELECT count(*) FROM chat_sessions) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM chat_sessions) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM chat_sessions WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM chat_sessions) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'messages' AS table_name,
       (SELECT count(*) FROM messages) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM messages) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM messages WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM messages) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'payments' AS table_name,
       (SELECT count(*) FROM payments) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM payments) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM payments WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM payments) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'ai_model_runs' AS table_name,
       (SELECT count(*) FROM ai_model_runs) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM ai_model_runs) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM ai_model_runs WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM ai_model_runs) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'classification' AS table_name,
       (SELECT count(*) FROM classification) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM classification) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM classification WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM classification) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'subscription_plans' AS table_name,
       (SELECT count(*) FROM subscription_plans) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM subscription_plans) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM subscription_plans WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM subscription_plans) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'insurance_companies' AS table_name,
       (SELECT count(*) FROM insurance_companies) AS rows_read,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM insurance_companies) v GROUP BY id
                              HAVING id IS NOT NULL AND count(*) = 1)) AS rows_written,
       (SELECT count(*) FROM insurance_companies WHERE id IS NULL OR id IN (SELECT id FROM (SELECT DISTINCT * FROM insurance_companies) v
                                                           GROUP BY id HAVING count(*) > 1)) AS rows_quarantined
UNION ALL
SELECT 'guardian_dependent', (SELECT count(*) FROM guardian_dependent), (SELECT count(*) FROM guardian_dependent), 0
UNION ALL
SELECT 'message_flags', (SELECT count(*) FROM message_flags), (SELECT count(*) FROM message_flags), 0
