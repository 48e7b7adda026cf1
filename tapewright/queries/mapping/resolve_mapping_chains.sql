WITH RECURSIVE hops AS (
    SELECT source_column AS name, min(target_column) AS next_name, count(*) AS n_targets
    FROM proper_pairs
    GROUP BY source_column
), walks (source_column, name, visited) AS (
    SELECT name, name, CAST([] AS VARCHAR[]) FROM hops
    UNION ALL
    SELECT source_column, next_name, list_append(visited, name)
    FROM walks JOIN hops USING (name)
    WHERE n_targets = 1 AND NOT list_contains(visited, name)
)
SELECT source_column,
    CASE WHEN n_targets > 1 THEN 'conflict' WHEN n_targets = 1 THEN 'ring' ELSE 'resolved' END
        AS outcome,
    IF(n_targets IS NULL, name, NULL) AS final_name,
    CAST(IF(n_targets IS NULL, len(visited), NULL) AS INT) AS n_steps
FROM walks LEFT JOIN hops USING (name)
QUALIFY row_number() OVER (PARTITION BY source_column ORDER BY len(visited) DESC) = 1
