SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
    coalesce(loan_type, 'unknown') AS loan_type, count(*) AS n_payments,
    count(DISTINCT loan_id) AS n_loans,
    coalesce(sum(payment_amount) FILTER (payment_amount > 0), 0) AS collected,
    coalesce(sum(payment_amount) FILTER (payment_amount < 0), 0) AS reversed
FROM payments_keep_grain JOIN labelled_loans USING (loan_id)
WHERE is_current AND payment_date IS NOT NULL AND payment_amount IS NOT NULL
GROUP BY ALL
