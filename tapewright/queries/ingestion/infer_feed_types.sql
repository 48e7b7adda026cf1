WITH counted AS (
    SELECT table_name, column_name,
        count(*) FILTER (regexp_matches(value, '[^ \t\r\n]')) AS n_values,
        [
            ('INT', count(typed(value AS INT))),
            ('DECIMAL(18,2)', count(typed(value AS DECIMAL(18,2)))),
            ('DOUBLE', count(typed(value AS DOUBLE))),
            ('DATE', count(typed(value AS DATE))),
            ('UUID', count(typed(value AS UUID)))
        ] AS tried
    FROM (SELECT DISTINCT table_name, unnest(header) AS column_name FROM sound_files)
    LEFT JOIN file_cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, n_values,
    coalesce([t[1] FOR t IN tried IF t[2] > 0 AND t[2] = n_values][1], 'STRING') AS safe_type,
    coalesce([t[1] FOR t IN tried IF t[2] > 0 AND t[2] >= 0.95 * n_values][1], 'STRING')
        AS likely_type
FROM counted
