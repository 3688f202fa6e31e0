-- Row counts of the twelve tables, as read back from a published snapshot.
SELECT 'users' AS table_name, count(*) AS rows FROM users UNION ALL SELECT 'guardians', count(*) FROM guardians
UNION ALL SELECT 'dependents', count(*) FROM dependents
UNION ALL SELECT 'guardian_dependent', count(*) FROM guardian_dependent
UNION ALL SELECT 'chat_sessions', count(*) FROM chat_sessions UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'message_flags', count(*) FROM message_flags UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'ai_model_runs', count(*) FROM ai_model_runs
UNION ALL SELECT 'classification', count(*) FROM classification
UNION ALL SELECT 'subscription_plans', count(*) FROM subscription_plans
UNION ALL SELECT 'insurance_companies', count(*) FROM insurance_companies
