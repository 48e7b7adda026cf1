SELECT table_name, column_name, count(is_valid) AS n_rows,
    count(*) FILTER (NOT is_valid) AS n_failures, count(is_valid) - count(value) AS n_raw_null,
    n_failures = 0 AS passed
FROM raw_columns LEFT JOIN judged_cells USING (table_name, column_name)
GROUP BY table_name, column_name
