SELECT ingestion_timestamp, count(*) AS n_rows,
    count(*) FILTER (
        (loan_id IS NOT NULL AND typed(loan_id AS INT) IS NULL)
        OR (payment_date IS NOT NULL AND typed(payment_date AS DATE) IS NULL)
        OR (payment_amount IS NOT NULL AND typed(payment_amount AS DECIMAL(18,2)) IS NULL)
    ) AS n_bad_rows,
    n_bad_rows = 0 AS accepted,
    IF(accepted, coalesce(sum(typed(payment_amount AS DECIMAL(18,2))), 0), 0) AS stored_total
FROM payment_history
GROUP BY ingestion_timestamp
