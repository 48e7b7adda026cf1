WITH conformed AS (
    SELECT r, typed(r.loan_id AS INT) AS loan_id, typed(r.borrower_id AS UUID) AS borrower_id,
        typed(r.co_borrower_id AS UUID) AS co_borrower_id, last_name,
        typed(r.credit_score AS INT) AS credit_score, typed(r.income AS DECIMAL(18,2)) AS income,
        typed(r.dob AS DATE) AS dob
    FROM borrowers_data r
)
SELECT * EXCLUDE (r),
    CAST(r.loan_id IS NOT NULL AND loan_id IS NULL AS INT)
    + CAST(r.borrower_id IS NOT NULL AND borrower_id IS NULL AS INT)
    + CAST(r.co_borrower_id IS NOT NULL AND co_borrower_id IS NULL AS INT)
    + CAST(r.credit_score IS NOT NULL AND credit_score IS NULL AS INT)
    + CAST(r.income IS NOT NULL AND income IS NULL AS INT)
    + CAST(r.dob IS NOT NULL AND dob IS NULL AS INT) AS n_invalid
FROM conformed
