SELECT loan_id, payment_date, payment_amount, ingestion_timestamp
FROM payments SEMI JOIN loans USING (loan_id) SEMI JOIN borrowers USING (loan_id)
