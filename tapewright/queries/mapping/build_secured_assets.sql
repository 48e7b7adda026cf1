WITH suppliers AS (
    SELECT map_from_entries(list((mapped_name, path))) AS paths
    FROM (
        SELECT mapped_name, min('$.' || table_name || '.' || column_name) AS path
        FROM mapped_columns
        WHERE kept AND table_name IN ('collateral_details', 'loan_master_data')
        GROUP BY mapped_name
    )
), matched AS (
    SELECT typed(k.loan_id AS INT) AS loan_id, (SELECT paths FROM suppliers) AS paths,
        to_json({collateral_details: k, loan_master_data: l}) AS doc
    FROM collateral_details k
    LEFT JOIN loan_master_data l ON typed(l.loan_id AS INT) = typed(k.loan_id AS INT)
), supplied AS (
    SELECT loan_id, doc ->> paths['asset_kind'] AS asset_kind,
        doc ->> paths['asset_value'] AS asset_value, doc ->> paths['asset_ref'] AS asset_ref,
        doc ->> paths['product'] AS product, doc ->> paths['principal'] AS principal
    FROM matched
)
SELECT loan_id, asset_kind, typed(asset_value AS DECIMAL(10,2)) AS asset_value, asset_ref, product,
    typed(principal AS DECIMAL(18,2)) AS principal
FROM supplied
WHERE loan_id IS NOT NULL
