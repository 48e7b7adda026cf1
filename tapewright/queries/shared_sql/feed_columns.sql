-- The columns of the table that each route gets in an empty database.
SELECT table_name, unnest(expected) AS column_name,
    CAST(generate_subscripts(expected, 1) AS INT) AS column_no
FROM (SELECT DISTINCT table_name, expected FROM sound_files)
