WITH numbered AS (
    SELECT loan_id, ingestion_timestamp, max(loan_status) AS status,
        row_number() OVER (PARTITION BY loan_id ORDER BY ingestion_timestamp)
        - row_number() OVER (PARTITION BY loan_id, status ORDER BY ingestion_timestamp) AS island
    FROM labelled_loans
    WHERE loan_status IS NOT NULL
    GROUP BY loan_id, ingestion_timestamp
), periods AS (
    SELECT loan_id, status, min(ingestion_timestamp) AS valid_from
    FROM numbered
    GROUP BY loan_id, status, island
)
SELECT loan_id, CAST(row_number() OVER in_time AS INT) AS period_no, status AS loan_status,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM periods
WINDOW in_time AS (PARTITION BY loan_id ORDER BY valid_from)
