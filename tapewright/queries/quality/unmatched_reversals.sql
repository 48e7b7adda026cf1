SELECT loan_id, abs(payment_amount) AS amount,
    count(*) FILTER (payment_amount > 0) AS n_payments,
    count(*) FILTER (payment_amount < 0) AS n_reversals,
    -sum(payment_amount) AS excess
FROM payments
WHERE loan_id IS NOT NULL
GROUP BY loan_id, amount
HAVING sum(payment_amount) < 0
