SELECT l.*, count(*) AS copies
FROM loans_with_raw_matches l LEFT JOIN collateral_cleansed USING (loan_id)
GROUP BY ALL
