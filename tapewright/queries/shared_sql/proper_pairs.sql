SELECT DISTINCT source_column, target_column
FROM field_mappings
WHERE source_column != '' AND target_column != '' AND source_column != target_column
