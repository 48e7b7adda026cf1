SELECT DISTINCT loan_id, document_type, document_link FROM papers WHERE loan_id IS NOT NULL
