SELECT * FROM early_collateral_cleansed WHERE loan_id IS NOT NULL
UNION ALL
SELECT * FROM collateral_cleansed
WHERE loan_id > (SELECT coalesce(max(loan_id), -2147483649) FROM early_collateral_cleansed)
