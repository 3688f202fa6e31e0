-- Plan implied by the latest confirmed payment's billing cycle, per user.
SELECT u.id AS user_id,
       CASE (SELECT p.billing_cycle FROM payments p WHERE p.user_id = u.id AND p.status = 'confirmed'
             ORDER BY p.confirmed_at DESC NULLS LAST, p.id DESC LIMIT 1)
         WHEN 'annual' THEN 'premium_annual' WHEN 'monthly' THEN 'premium_monthly' ELSE 'free' END AS plan
FROM users u
