SELECT table_name, column_name, value AS raw_value, count(*) AS n_rows,
    min(ingestion_timestamp) AS first_seen
FROM judged_cells
WHERE value IS NOT NULL
    AND NOT is_valid
    AND (table_name, column_name, value) != ('borrowers_data', 'co_borrower_id', '')
GROUP BY ALL
