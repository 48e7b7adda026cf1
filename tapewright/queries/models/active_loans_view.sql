SELECT * EXCLUDE (ingestion_timestamp, load_day, is_current) FROM loans WHERE loan_status = 'active'
