-- The loan and main amount of each row of each model, built without the copies that joins add.
SELECT 'borrowers_cleansed' AS model, loan_id, income AS amount FROM borrowers_cleansed
UNION ALL SELECT 'collateral_cleansed', loan_id, collateral_value FROM collateral
UNION ALL SELECT 'documents_cleansed', loan_id, NULL FROM papers
UNION ALL SELECT 'loan_master_cleansed', loan_id, loan_amount FROM loans
UNION ALL SELECT 'payments_cleansed', loan_id, payment_amount FROM payments_keep_grain
UNION ALL SELECT 'delinquency_cleansed', loan_id, NULL
FROM reports SEMI JOIN loans USING (loan_id) SEMI JOIN borrowers USING (loan_id)
