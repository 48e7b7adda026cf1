SELECT b.borrower_id, b.co_borrower_id, b.loan_id, b.first_name, b.last_name, b.ssn, b.dob, b.email,
    b.phone_number, b.address, b.income, b.credit_score,
    coalesce(c.relationship_to_borrower, '') AS relationship_to_borrower
FROM borrowers b
LEFT JOIN co_borrowers c ON c.co_borrower_id = b.co_borrower_id
