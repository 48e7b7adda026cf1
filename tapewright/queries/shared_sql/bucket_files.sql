-- Every file that has bytes, with the table that its key routes it to.
SELECT *, strlen(csv_text) AS n_bytes,
    regexp_replace(lower(split_part(object_key, '.', 1)), '[ /-]', '_', 'g') AS table_name
FROM bucket_objects
WHERE csv_text != ''
