SELECT * EXCLUDE (ingestion_timestamp, load_day, is_current),
    CAST(year(load_day) AS INT) AS batch_year
FROM loans
WHERE loan_id IS NOT NULL
QUALIFY batch_year = max(batch_year) OVER (PARTITION BY loan_id)
