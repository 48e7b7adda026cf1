SELECT object_key, n_bytes, table_name FROM bucket_files
