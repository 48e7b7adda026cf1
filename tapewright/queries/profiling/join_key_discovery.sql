WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM raw_cells WHERE value != '' GROUP BY ALL
), sides AS (
    SELECT table_name, column_name, count(value) AS n_distinct
    FROM raw_columns LEFT JOIN counts USING (table_name, column_name)
    GROUP BY ALL
), common AS (
    SELECT l.table_name AS left_table, r.table_name AS right_table, column_name,
        count(*) AS n_shared, max(l.n) AS left_most, max(r.n) AS right_most
    FROM counts l JOIN counts r USING (column_name, value)
    WHERE l.table_name < r.table_name
    GROUP BY ALL
), candidates AS (
    SELECT l.table_name AS left_table, r.table_name AS right_table, column_name,
        l.n_distinct AS left_distinct, r.n_distinct AS right_distinct
    FROM sides l JOIN sides r USING (column_name)
    WHERE l.table_name < r.table_name
)
SELECT c.*, coalesce(n_shared, 0) AS n_shared,
    coalesce(n_shared, 0) / nullif(least(left_distinct, right_distinct), 0) AS overlap,
    coalesce(left_most, 0) AS left_max_matches, coalesce(right_most, 0) AS right_max_matches
FROM candidates c LEFT JOIN common USING (left_table, right_table, column_name)
