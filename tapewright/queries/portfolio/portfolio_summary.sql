SELECT coalesce(loan_type, 'unknown') AS loan_type, coalesce(loan_status, 'unknown') AS loan_status,
    count(*) AS n_loans, coalesce(sum(loan_amount), 0) AS amount_total,
    coalesce(sum(remaining_balance), 0) AS balance_total,
    sum(interest_rate * weight) / sum(weight) AS weighted_rate
FROM (
    SELECT *,
        IF(remaining_balance > 0 AND isfinite(interest_rate), remaining_balance, NULL) AS weight
    FROM labelled_loans
    WHERE is_current
)
GROUP BY ALL
