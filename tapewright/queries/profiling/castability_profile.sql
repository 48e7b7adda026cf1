WITH counted AS (
    SELECT table_name, column_name, count(ingestion_timestamp) AS n_rows, count(value) AS n_filled,
        unnest(['INT', 'DOUBLE', 'DECIMAL(18,2)', 'DATE', 'UUID']) AS type_name,
        unnest([
            count(typed(value AS INT)),
            count(typed(value AS DOUBLE)),
            count(typed(value AS DECIMAL(18,2))),
            count(typed(value AS DATE)),
            count(typed(value AS UUID))
        ]) AS n_valid
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, type_name, n_valid, n_filled - n_valid AS n_invalid,
    n_rows - n_filled AS n_null, n_filled = n_valid AS castable
FROM counted
