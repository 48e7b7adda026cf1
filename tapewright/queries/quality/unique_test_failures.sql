SELECT *, count(*) AS n_rows
FROM (
    SELECT 'loan_master_data' AS table_name, 'loan_id' AS column_name,
        CAST(loan_id AS TEXT) AS failing_value
    FROM loans
    UNION ALL SELECT 'borrowers_data', 'borrower_id', borrower_id FROM borrowers
    UNION ALL SELECT 'co_borrowers_data', 'co_borrower_id', co_borrower_id FROM co_borrowers
    UNION ALL SELECT 'collateral_details', 'vin_or_property_id', vin_or_property_id FROM collateral
    UNION ALL SELECT 'loan_documents', 'document_link', document_link FROM papers
)
WHERE failing_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
