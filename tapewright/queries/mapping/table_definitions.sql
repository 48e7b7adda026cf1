SELECT 'raw' AS layer, table_name, column_no, column_name, 'string' AS column_type FROM raw_columns
UNION ALL
SELECT 'raw', table_name, max(column_no) + 1, 'ingestion_timestamp', 'timestamp'
FROM raw_columns
GROUP BY table_name
UNION ALL
SELECT 'raw', 'field_mappings', unnest([1, 2, 3]), unnest(['id', 'source_column', 'target_column']),
    'string'
UNION ALL
SELECT 'cleansed', target_table,
    CAST(row_number() OVER (PARTITION BY target_table ORDER BY column_no, target_column) AS INT),
    target_column, replace(replace(lower(target_type), ' ', ''), 'uuid', 'string')
FROM target_columns
