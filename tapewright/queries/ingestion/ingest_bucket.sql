SELECT table_name, column_name, t.column_no, count(value) AS n_rows,
    count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
    CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS n_chars
FROM feed_columns t
LEFT JOIN (SELECT * FROM file_cells WHERE has_expected_names) USING (table_name, column_name)
GROUP BY ALL
