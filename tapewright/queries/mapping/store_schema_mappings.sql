SELECT raw_table, internal_table, mappings, false AS is_new FROM schema_mappings
UNION ALL
SELECT table_name, target_table,
    to_json(list({source: source_column, target: target_column} ORDER BY source_column))::TEXT,
    true
FROM usable_pairs
JOIN raw_columns ON column_name = source_column
JOIN target_columns USING (target_column)
GROUP BY table_name, target_table
