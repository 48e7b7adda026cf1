SELECT object_key, CAST(generate_subscripts(fields, 1) AS INT) AS column_no,
    unnest(fields) AS column_name
FROM file_lines
WHERE line_no = 0 AND NOT never_closes
