WITH offers AS (
    SELECT target_table, target_column, target_type, table_name, column_name
    FROM target_columns LEFT JOIN mapped_columns ON mapped_name = target_column AND kept
), counted AS (
    SELECT target_table, target_column, table_name, column_name, count(value) AS n_filled,
        count(ingestion_timestamp) AS n_rows,
        count(*) FILTER (
            CASE target_type
                WHEN 'STRING' THEN value IS NOT NULL
                WHEN 'INT' THEN typed(value AS INT) IS NOT NULL
                WHEN 'DOUBLE' THEN typed(value AS DOUBLE) IS NOT NULL
                WHEN 'DATE' THEN typed(value AS DATE) IS NOT NULL
                WHEN 'UUID' THEN typed(value AS UUID) IS NOT NULL
                ELSE length(ltrim(CAST(abs(typed(value AS DECIMAL(38,2))) AS TEXT), '0')) - 1
                    <= TRY_CAST(regexp_extract(target_type, '[0-9]+') AS INT)
            END
        ) AS n_taken
    FROM offers LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT target_table, target_column, table_name AS source_table, column_name AS source_column,
    IF(table_name IS NULL, NULL, n_taken) AS n_valid, n_filled - n_valid AS n_invalid,
    n_rows - n_valid - n_invalid AS n_null
FROM counted
