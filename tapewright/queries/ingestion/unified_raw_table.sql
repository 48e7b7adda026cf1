SELECT column_name, CAST(row_number() OVER (ORDER BY column_name) AS INT) AS column_no,
    (SELECT CAST(sum(n_records) AS BIGINT) FROM sound_files) AS n_rows,
    (SELECT CAST(sum(n_records) AS BIGINT) FROM sound_files) - count(value) AS n_null,
    count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct
FROM (SELECT DISTINCT unnest(header) AS column_name FROM sound_files)
LEFT JOIN file_cells USING (column_name)
GROUP BY column_name
