SELECT table_name, column_name, mapped_name, kept,
    IF(kept, count(value), NULL) AS n_filled, IF(kept, count(DISTINCT value), NULL) AS n_distinct
FROM mapped_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, mapped_name, kept
