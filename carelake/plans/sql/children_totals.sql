-- Children and the mean per guardian account.
SELECT (SELECT count(*) FROM dependents) AS total,
       CASE WHEN (SELECT count(*) FROM guardians) > 0
            THEN round_even((SELECT count(*) FROM dependents) / (SELECT count(*) FROM guardians), 2)
            ELSE 0.0 END AS per_account_avg
