SELECT m.model, count(k.model) AS n_rows, count(DISTINCT loan_id) AS n_loans,
    count(k.model) - count(loan_id) AS n_null_keys, sum(amount) AS amount_total
FROM model_names m LEFT JOIN rows_kept_once k ON k.model = m.model
GROUP BY m.model
