SELECT *, n_failures = 0 AS passed
FROM (
    SELECT model, 'unique' AS test_name, count(loan_id) FILTER (n_rows > 1) AS n_failures
    FROM model_loans
    GROUP BY model
    UNION ALL
    SELECT model, 'not_null', CAST(n_rows AS BIGINT) FROM model_loans WHERE loan_id IS NULL
)
