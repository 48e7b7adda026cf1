WITH roles AS (
    SELECT DISTINCT borrower_id AS person_id, loan_id, true AS own FROM borrowers
    UNION ALL (
        SELECT co_borrower_id, loan_id, false FROM co_borrowers
        EXCEPT SELECT borrower_id, loan_id, false FROM borrowers
    )
)
SELECT person_id, count(*) FILTER (own) AS n_own_loans, count(*) FILTER (NOT own) AS n_co_loans,
    coalesce(sum(remaining_balance) FILTER (own), 0) AS own_balance,
    coalesce(sum(remaining_balance) FILTER (NOT own), 0) AS co_balance
FROM roles JOIN loans USING (loan_id)
WHERE is_current AND person_id IS NOT NULL
GROUP BY person_id
