-- The records, by name, of the sound files that have just the text columns of their raw table.
SELECT object_key, table_name, map_from_entries(list((column_name, value))) AS r
FROM file_cells
JOIN (SELECT table_name, list(column_name) AS declared FROM raw_columns GROUP BY table_name)
    USING (table_name)
WHERE list_sort(header) = list_sort(declared)
GROUP BY object_key, table_name, line_no
