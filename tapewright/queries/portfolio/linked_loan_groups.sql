WITH RECURSIVE mentions AS (
    SELECT loan_id, borrower_id AS person FROM borrowers WHERE loan_id IS NOT NULL
    UNION SELECT loan_id, co_borrower_id FROM co_borrowers WHERE loan_id IS NOT NULL
), reached (loan_id, origin) AS (
    SELECT loan_id, loan_id FROM mentions
    UNION
    SELECT b.loan_id, origin
    FROM reached r JOIN mentions a USING (loan_id) JOIN mentions b USING (person)
    WHERE origin < b.loan_id
)
SELECT loan_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY loan_id
