SELECT *
FROM (
    SELECT * FROM early_loan_master_cleansed
    UNION ALL
    SELECT l.*, count(*)
    FROM loans_with_raw_matches l
    LEFT JOIN collateral_incremental USING (loan_id)
    ANTI JOIN early_loan_master_cleansed USING (loan_id)
    GROUP BY ALL
)
WHERE loan_id IS NOT NULL
