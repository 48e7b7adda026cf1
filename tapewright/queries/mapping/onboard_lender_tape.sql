WITH supplied AS (
    SELECT object_key, last_modified, line_no,
        arg_min(value, column_no) FILTER (name = 'loan_id') AS id,
        arg_min(value, column_no) FILTER (name = 'product') AS product,
        arg_min(value, column_no) FILTER (name = 'principal') AS principal,
        arg_min(value, column_no) FILTER (name = 'balance') AS balance,
        arg_min(value, column_no) FILTER (name = 'annual_rate') AS annual_rate,
        arg_min(value, column_no) FILTER (name = 'origination_date') AS origination_date,
        arg_min(value, column_no) FILTER (name = 'maturity_date') AS maturity_date,
        arg_min(value, column_no) FILTER (name = 'loan_status') AS loan_status
    FROM (
        SELECT *, coalesce(target_column, column_name) AS name
        FROM file_cells LEFT JOIN usable_pairs ON source_column = column_name
        WHERE table_name = 'north_loan_tape'
    )
    GROUP BY object_key, last_modified, line_no
)
SELECT typed(id AS INT) AS loan_id, product, typed(principal AS DECIMAL(18,2)) AS principal,
    typed(balance AS DECIMAL(18,2)) AS balance, typed(annual_rate AS DOUBLE) AS annual_rate,
    typed(origination_date AS DATE) AS origination_date,
    typed(maturity_date AS DATE) AS maturity_date, loan_status, object_key
FROM supplied
WHERE loan_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY loan_id ORDER BY last_modified DESC, object_key DESC) = 1
