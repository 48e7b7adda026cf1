-- The loan master model before its join to the cleansed collateral.
SELECT loan_id, loan_type, loan_amount, remaining_balance, interest_rate, origination_date,
    maturity_date, payment_frequency, loan_status
FROM loans
LEFT JOIN borrowers USING (loan_id)
LEFT JOIN co_borrowers USING (loan_id)
LEFT JOIN reports USING (loan_id)
LEFT JOIN payments USING (loan_id)
LEFT JOIN papers USING (loan_id)
