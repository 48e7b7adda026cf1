SELECT column_name FROM raw_columns
UNION SELECT 'ingestion_timestamp'
UNION
SELECT column_name
FROM feed_columns ANTI JOIN raw_columns USING (table_name)
WHERE table_name != 'field_mappings'
