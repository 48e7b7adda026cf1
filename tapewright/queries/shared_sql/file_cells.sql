-- Every value of every sound file.
SELECT f.*, line_no, unnest(fields) AS value, unnest(header) AS column_name,
    generate_subscripts(fields, 1) AS column_no
FROM sound_files f JOIN file_lines USING (object_key)
WHERE line_no > 0
