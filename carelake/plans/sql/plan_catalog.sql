-- Active plans, cheapest first.
SELECT id, name, max_dependents, CAST(price_monthly_usd AS DOUBLE) AS price_monthly,
       CAST(price_annual_usd AS DOUBLE) AS price_annual,
       CAST(row_number() OVER (ORDER BY price_monthly_usd, id) AS INTEGER) AS rank
FROM subscription_plans WHERE active
