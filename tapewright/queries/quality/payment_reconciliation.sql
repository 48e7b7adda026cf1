SELECT CAST(date_trunc('month', load_day) AS DATE) AS load_month, outcome, count(*) AS n_rows,
    count(*) - count(payment_amount) AS n_no_amount,
    coalesce(sum(payment_amount), 0) AS amount_total
FROM (
    SELECT *,
        CASE
            WHEN loan_id IS NULL THEN 'bad_key'
            WHEN NOT EXISTS (SELECT 1 FROM loans o WHERE o.loan_id = p.loan_id) THEN 'no_loan'
            WHEN NOT EXISTS (SELECT 1 FROM borrowers o WHERE o.loan_id = p.loan_id)
                THEN 'no_borrower'
            ELSE 'kept'
        END AS outcome
    FROM payments p
)
GROUP BY ALL
