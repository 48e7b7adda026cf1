-- Each raw text column's mapped name, and whether it is the leftmost of its table with that name.
SELECT table_name, column_name, coalesce(target_column, column_name) AS mapped_name,
    row_number() OVER (PARTITION BY table_name, mapped_name ORDER BY column_no) = 1 AS kept
FROM raw_columns LEFT JOIN usable_pairs ON source_column = column_name
