SELECT object_key,
    first_value(object_key) OVER (
        PARTITION BY table_name, csv_text ORDER BY last_modified, object_key
    ) AS original_key,
    table_name, n_bytes
FROM bucket_files
QUALIFY object_key != original_key
