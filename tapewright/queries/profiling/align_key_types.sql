WITH keyed AS (
    SELECT column_name AS key_name, table_name, value,
        IF(key_name = 'loan_id', CAST(typed(value AS INT) AS TEXT), typed(value AS UUID)) AS aligned
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE column_name IN ('loan_id', 'co_borrower_id')
)
SELECT key_name, table_name, count(value) - count(aligned) AS n_invalid,
    count(DISTINCT value) FILTER (aligned IS NOT NULL) AS n_spellings,
    count(DISTINCT aligned) AS n_keys,
    CASE
        WHEN sum(count(value) - count(aligned)) OVER (PARTITION BY key_name) > 0 THEN 'STRING'
        WHEN key_name = 'loan_id' THEN 'INT'
        ELSE 'UUID'
    END AS safe_type
FROM keyed
GROUP BY key_name, table_name
