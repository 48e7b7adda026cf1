SELECT loan_id,
    printf('00000000-0000-0000-0000-%012x', CAST(loan_id AS BIGINT) & 4294967295) AS loan_uuid,
    document_type, document_link
FROM papers
LEFT JOIN borrowers USING (loan_id)
LEFT JOIN co_borrowers USING (loan_id)
LEFT JOIN collateral USING (loan_id)
LEFT JOIN reports USING (loan_id)
LEFT JOIN loans USING (loan_id)
