SELECT * FROM delinquency_cleansed SEMI JOIN early_delinquency_cleansed USING (loan_id)
