-- The typed loans that have an id, with their type and status trimmed and in lower case.
SELECT * REPLACE (
    nullif(lower(regexp_replace(loan_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS loan_type,
    nullif(lower(regexp_replace(loan_status, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '')
        AS loan_status
)
FROM loans
WHERE loan_id IS NOT NULL
