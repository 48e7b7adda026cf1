SELECT *, loan_id IN (SELECT loan_id FROM early_payments_cleansed) AS replaced
FROM payments_cleansed
