SELECT l.loan_id, loan_status, loan_amount, remaining_balance, borrower_id, credit_score,
    (SELECT count(DISTINCT co_borrower_id) FROM co_borrowers o WHERE o.loan_id = l.loan_id)
        AS n_co_borrowers,
    (SELECT count(*) FROM collateral o WHERE o.loan_id = l.loan_id) AS n_collateral,
    (SELECT count(*) FROM papers o WHERE o.loan_id = l.loan_id) AS n_documents,
    (SELECT count(*) FROM payments o WHERE o.loan_id = l.loan_id) AS n_payments,
    coalesce((SELECT sum(payment_amount) FROM payments o WHERE o.loan_id = l.loan_id), 0)
        AS paid_total,
    (SELECT max(payment_date) FROM payments o WHERE o.loan_id = l.loan_id) AS last_payment_date,
    (SELECT max(delinquency_status) FROM reports o WHERE o.loan_id = l.loan_id)
        AS worst_days_past_due
FROM loans l LEFT JOIN borrowers b ON b.loan_id = l.loan_id AND b.is_current
WHERE l.is_current AND l.loan_id IS NOT NULL
