SELECT loan_id, delinquency_status, last_reported_date
FROM reports
JOIN loans USING (loan_id)
JOIN borrowers USING (loan_id)
LEFT JOIN co_borrowers USING (loan_id)
LEFT JOIN collateral USING (loan_id)
