SELECT object_key, f.table_name,
    CASE
        WHEN bool_and(n_records IS NOT NULL) OVER (ORDER BY object_key) THEN 1
        WHEN n_records IS NOT NULL THEN 2
    END AS loaded_in,
    coalesce(n_records, 0) AS n_rows
FROM bucket_files f
LEFT JOIN (SELECT * FROM sound_files WHERE has_expected_names) USING (object_key)
