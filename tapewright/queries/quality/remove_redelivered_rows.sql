WITH landed (table_name, landed_at, content) AS (
    SELECT 'loan_master_data', ingestion_timestamp, to_json(r) FROM loan_master_data r
    UNION ALL SELECT 'borrowers_data', ingestion_timestamp, to_json(r) FROM borrowers_data r
    UNION ALL SELECT 'co_borrowers_data', ingestion_timestamp, to_json(r) FROM co_borrowers_data r
    UNION ALL SELECT 'collateral_details', ingestion_timestamp, to_json(r) FROM collateral_details r
    UNION ALL SELECT 'delinquency_status', ingestion_timestamp, to_json(r) FROM delinquency_status r
    UNION ALL SELECT 'payment_history', ingestion_timestamp, to_json(r) FROM payment_history r
    UNION ALL SELECT 'loan_documents', ingestion_timestamp, to_json(r) FROM loan_documents r
), marked AS (
    SELECT table_name,
        CAST(json_merge_patch(content, '{"ingestion_timestamp": 0}') AS TEXT) AS texts,
        landed_at = min(landed_at) OVER (PARTITION BY table_name, texts) AS stays
    FROM landed
)
SELECT table_name, count(stays) AS n_rows, count(*) FILTER (NOT stays) AS n_removed,
    count(*) FILTER (stays) AS n_kept, count(DISTINCT texts) AS n_distinct
FROM (SELECT DISTINCT table_name FROM raw_columns) LEFT JOIN marked USING (table_name)
GROUP BY table_name
