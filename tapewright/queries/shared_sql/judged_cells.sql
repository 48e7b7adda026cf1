-- Every raw value, and whether it has a value of the type that its column stands for.
SELECT *,
    CASE own_type
        WHEN 'STRING' THEN value IS NOT NULL
        WHEN 'INT' THEN typed(value AS INT) IS NOT NULL
        WHEN 'DOUBLE' THEN typed(value AS DOUBLE) IS NOT NULL
        WHEN 'DATE' THEN typed(value AS DATE) IS NOT NULL
        WHEN 'UUID' THEN typed(value AS UUID) IS NOT NULL
        WHEN 'DECIMAL(9,2)' THEN typed(value AS DECIMAL(9,2)) IS NOT NULL
        WHEN 'DECIMAL(10,2)' THEN typed(value AS DECIMAL(10,2)) IS NOT NULL
        WHEN 'DECIMAL(18,2)' THEN typed(value AS DECIMAL(18,2)) IS NOT NULL
    END AS is_valid
FROM raw_cells
