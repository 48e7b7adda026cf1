SELECT *
FROM (
    SELECT loan_id, 'terms' AS activity, origination_date AS activity_date, loan_amount AS amount,
        CAST(NULL AS INT) AS days_past_due
    FROM loans
    UNION ALL SELECT loan_id, 'payment', payment_date, payment_amount, NULL FROM payments
    UNION ALL SELECT loan_id, 'report', last_reported_date, NULL, delinquency_status FROM reports
)
WHERE loan_id IS NOT NULL
