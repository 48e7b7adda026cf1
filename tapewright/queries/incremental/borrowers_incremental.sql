SELECT *, EXISTS (SELECT 1 FROM early_borrowers_cleansed e WHERE e.loan_id = n.loan_id) AS replaced
FROM borrowers_cleansed n
WHERE loan_id IS NOT NULL
