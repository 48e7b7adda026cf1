SELECT object_key, f.table_name,
    CASE
        WHEN header IS NULL THEN 'malformed'
        WHEN header = expected THEN 'ok'
        WHEN has_expected_names THEN 'reordered'
        ELSE 'other_columns'
    END AS verdict,
    n_records
FROM bucket_files f LEFT JOIN sound_files USING (object_key)
