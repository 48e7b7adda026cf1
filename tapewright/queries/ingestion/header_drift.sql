SELECT table_name, min(object_key) AS first_key, count(*) AS n_files,
    min(last_modified) AS first_seen, max(last_modified) AS last_seen,
    coalesce(array_to_string(list_sort(any_value(extra)), '|'), '') AS added,
    coalesce(array_to_string(list_sort(any_value(lacking)), '|'), '') AS missing
FROM (
    SELECT *, [name FOR name IN header IF NOT list_contains(expected, name)] AS extra,
        [name FOR name IN expected IF NOT list_contains(header, name)] AS lacking
    FROM sound_files
)
GROUP BY table_name, header
