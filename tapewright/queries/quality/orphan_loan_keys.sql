SELECT table_name, loan_id, count(*) AS n_rows, min(landed_at) AS first_seen,
    max(landed_at) AS last_seen
FROM (
    SELECT table_name, typed(value AS INT) AS loan_id, ingestion_timestamp AS landed_at
    FROM raw_cells
    WHERE column_name = 'loan_id'
)
ANTI JOIN loans USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY table_name, loan_id
