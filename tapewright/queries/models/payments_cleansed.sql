SELECT loan_id, payment_date, payment_amount
FROM payments
JOIN loans USING (loan_id)
JOIN borrowers USING (loan_id)
LEFT JOIN co_borrowers USING (loan_id)
LEFT JOIN collateral USING (loan_id)
LEFT JOIN reports USING (loan_id)
