SELECT *,
    CASE
        WHEN coalesce(source_column, '') = '' OR coalesce(target_column, '') = '' THEN 'incomplete'
        WHEN source_column = target_column THEN 'self'
        WHEN (SELECT count(*) FROM proper_pairs o WHERE o.source_column = p.source_column) > 1
            THEN 'conflict'
        WHEN source_column IN (SELECT source_column FROM usable_pairs) THEN 'usable'
        ELSE 'chain'
    END AS verdict,
    EXISTS (SELECT 1 FROM raw_columns WHERE column_name = source_column) AS source_known
FROM (SELECT source_column, target_column, count(*) AS n_rows FROM field_mappings GROUP BY ALL) p
