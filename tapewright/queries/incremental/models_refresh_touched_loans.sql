SELECT model, CAST(sum(IF(loan_id IS NULL, 0, n_rows)) AS BIGINT) AS n_rows,
    count(loan_id) AS n_loans,
    CAST(sum(amount) FILTER (loan_id IS NOT NULL) AS DECIMAL(38,2)) AS amount_total
FROM model_loans
GROUP BY model
