WITH counted AS (
    SELECT loan_id, count(*) AS n_payments,
        (SELECT count(*) FROM loans o WHERE o.loan_id = p.loan_id) AS n_master,
        (SELECT count(*) FROM borrowers o WHERE o.loan_id = p.loan_id) AS n_borrowers,
        (SELECT count(*) FROM co_borrowers o WHERE o.loan_id = p.loan_id) AS n_co_borrowers,
        (SELECT count(*) FROM collateral o WHERE o.loan_id = p.loan_id) AS n_collateral,
        (SELECT count(*) FROM reports o WHERE o.loan_id = p.loan_id) AS n_reports,
        coalesce(sum(payment_amount), 0) AS true_total
    FROM payments p
    GROUP BY loan_id
), modelled AS (
    SELECT loan_id, count(*) AS n_rows, coalesce(sum(payment_amount), 0) AS total
    FROM payments_cleansed
    GROUP BY loan_id
)
SELECT c.* EXCLUDE (true_total), n_rows // n_payments AS factor, total - true_total AS excess_amount
FROM counted c JOIN modelled USING (loan_id)
WHERE n_rows > n_payments
