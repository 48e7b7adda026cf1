-- Each model's rows and main total per loan id. A row of zeros keeps an empty model listed.
SELECT model, loan_id, sum(copies) AS n_rows, sum(CAST(amount AS DECIMAL(38,2)) * copies) AS amount
FROM (
    SELECT 'borrowers_cleansed' AS model, loan_id, 1 AS copies, income AS amount
    FROM borrowers_cleansed
    UNION ALL SELECT 'collateral_cleansed', loan_id, 1, collateral_value FROM collateral_cleansed
    UNION ALL SELECT 'delinquency_cleansed', loan_id, 1, NULL FROM delinquency_cleansed
    UNION ALL SELECT 'documents_cleansed', loan_id, 1, NULL FROM documents_cleansed
    UNION ALL SELECT 'loan_master_cleansed', loan_id, copies, loan_amount FROM loan_master_cleansed
    UNION ALL SELECT 'payments_cleansed', loan_id, 1, payment_amount FROM payments_cleansed
    UNION ALL SELECT model, NULL, 0, NULL FROM model_names
)
GROUP BY model, loan_id
