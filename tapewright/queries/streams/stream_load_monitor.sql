WITH judged AS (
    SELECT CAST(make_timestamp(epoch_us(ingestion_timestamp)) AS DATE) AS load_day,
        typed(payment_date AS DATE) AS paid_on, typed(payment_amount AS DECIMAL(18,2)) AS amount,
        (loan_id IS NOT NULL AND typed(loan_id AS INT) IS NULL)
        OR (payment_date IS NOT NULL AND paid_on IS NULL)
        OR (payment_amount IS NOT NULL AND amount IS NULL) AS is_invalid
    FROM payment_history
)
SELECT load_day, count(*) AS n_rows, count(*) FILTER (is_invalid) AS n_invalid,
    count(*) FILTER (load_day - paid_on > 30) AS n_late, coalesce(sum(amount), 0) AS amount_total
FROM judged
GROUP BY load_day
