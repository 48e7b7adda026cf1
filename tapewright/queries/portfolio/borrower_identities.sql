WITH RECURSIVE people AS (
    SELECT borrower_id,
        replace(regexp_replace(ssn, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '-', '') AS tax_number,
        lower(regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS mailbox
    FROM borrowers
    WHERE borrower_id IS NOT NULL
), mentions AS (
    SELECT borrower_id, tax_number AS link
    FROM people
    WHERE regexp_full_match(tax_number, '[0-9]{9}') AND tax_number != '000000000'
    UNION SELECT borrower_id, mailbox FROM people WHERE contains(mailbox, '@')
), reached (borrower_id, origin) AS (
    SELECT borrower_id, borrower_id FROM people
    UNION
    SELECT b.borrower_id, origin
    FROM reached r JOIN mentions a USING (borrower_id) JOIN mentions b USING (link)
    WHERE origin < b.borrower_id
)
SELECT borrower_id, min(origin) AS identity_id, count(*) OVER (PARTITION BY identity_id) AS n_ids
FROM reached
GROUP BY borrower_id
