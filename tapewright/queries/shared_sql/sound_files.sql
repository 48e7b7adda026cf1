-- The sound files, each with its header and that of the first sound file of its table.
WITH judged AS (
    SELECT object_key, arg_min(fields, line_no) AS header, count(*) - 1 AS n_records
    FROM file_lines
    GROUP BY object_key
    HAVING bool_and(is_proper) AND min(len(fields)) = max(len(fields))
), named AS (
    SELECT object_key, table_name, last_modified, header, n_records,
        arg_min(header, object_key) OVER (PARTITION BY table_name) AS expected
    FROM judged JOIN bucket_files USING (object_key)
    WHERE list_unique([lower(name) FOR name IN header] || ['', 'ingestion_timestamp'])
        = len(header) + 2
)
SELECT *, list_sort(header) = list_sort(expected) AS has_expected_names FROM named
