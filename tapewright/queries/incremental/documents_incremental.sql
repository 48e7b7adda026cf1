SELECT *
FROM (
    SELECT * FROM early_documents_cleansed
    UNION ALL
    SELECT * FROM documents_cleansed ANTI JOIN early_documents_cleansed USING (loan_id)
)
WHERE loan_id IS NOT NULL
