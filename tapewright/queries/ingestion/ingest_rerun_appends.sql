WITH standing AS (
    SELECT table_name, list(DISTINCT column_name) AS names,
        count(ingestion_timestamp) FILTER (column_no = 1) AS rows_before
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name, column_no)
    GROUP BY table_name
), all_tables AS (
    SELECT * FROM standing
    UNION ALL
    SELECT DISTINCT table_name, expected, 0 FROM sound_files ANTI JOIN standing USING (table_name)
)
SELECT t.table_name, count(s.object_key) AS files_loaded,
    count(f.object_key) - count(s.object_key) AS files_refused, rows_before,
    CAST(rows_before + coalesce(sum(n_records), 0) AS BIGINT) AS rows_after_first,
    CAST(rows_before + 2 * coalesce(sum(n_records), 0) AS BIGINT) AS rows_after_second
FROM all_tables t
LEFT JOIN bucket_files f USING (table_name)
LEFT JOIN sound_files s ON s.object_key = f.object_key AND list_sort(header) = list_sort(names)
GROUP BY t.table_name, rows_before
