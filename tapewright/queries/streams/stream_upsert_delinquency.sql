SELECT loan_id, delinquency_status, last_reported_date, ingestion_timestamp
FROM reports
WHERE loan_id IS NOT NULL AND delinquency_status IS NOT NULL AND last_reported_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY last_reported_date DESC, ingestion_timestamp DESC, delinquency_status DESC
) = 1
