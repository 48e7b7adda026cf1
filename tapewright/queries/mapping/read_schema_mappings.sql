WITH parsed AS (
    SELECT raw_table, internal_table, json_extract(doc, '$[*]') AS entries,
        json_type(doc) = 'ARRAY' AND len(entries) = len([
            e FOR e IN entries
            IF json_type(e, '$.source') = 'VARCHAR' AND json_type(e, '$.target') = 'VARCHAR'
        ]) AS is_readable
    FROM (SELECT *, IF(json_valid(mappings), mappings, 'null') AS doc FROM schema_mappings)
), listed AS (
    SELECT raw_table, internal_table, CAST(generate_subscripts(entries, 1) AS INT) AS entry_no,
        unnest(entries) ->> '$.source' AS source, unnest(entries) ->> '$.target' AS target
    FROM parsed
    WHERE is_readable
)
SELECT *,
    IF(
        EXISTS (
            SELECT 1 FROM field_mappings WHERE source_column = source AND target_column = target
        ),
        'registered',
        'unregistered'
    ) AS verdict
FROM listed
UNION ALL
SELECT raw_table, internal_table, NULL, NULL, NULL, 'unreadable' FROM parsed WHERE NOT is_readable
