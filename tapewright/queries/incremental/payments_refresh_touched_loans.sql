WITH touched AS (
    SELECT loan_id FROM payments WHERE load_day >= '2024-12-01'
    UNION SELECT loan_id FROM loans WHERE load_day >= '2024-12-01'
    UNION SELECT loan_id FROM borrowers WHERE load_day >= '2024-12-01'
), stored AS (
    SELECT loan_id, payment_amount, 'after' AS state FROM payments_keep_grain
    UNION ALL
    SELECT loan_id, payment_amount, 'before'
    FROM payments
    WHERE load_day < '2024-12-01'
        AND loan_id IN (SELECT loan_id FROM loans WHERE load_day < '2024-12-01')
        AND loan_id IN (SELECT loan_id FROM borrowers WHERE load_day < '2024-12-01')
)
SELECT loan_id,
    count(*) FILTER (state = 'before') AS rows_before,
    count(*) FILTER (state = 'after') AS rows_after,
    coalesce(sum(payment_amount) FILTER (state = 'before'), 0) AS total_before,
    coalesce(sum(payment_amount) FILTER (state = 'after'), 0) AS total_after
FROM touched LEFT JOIN stored USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY loan_id
