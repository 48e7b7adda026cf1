SELECT * FROM proper_pairs p
WHERE NOT EXISTS (
    SELECT 1 FROM proper_pairs o
    WHERE (o.source_column = p.source_column AND o.target_column != p.target_column)
        OR o.source_column = p.target_column
        OR o.target_column = p.source_column
)
