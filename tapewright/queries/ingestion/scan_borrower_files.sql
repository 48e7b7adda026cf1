SELECT object_key,
    r['borrower_id'] AS borrower_id, r['co_borrower_id'] AS co_borrower_id, r['loan_id'] AS loan_id,
    r['first_name'] AS first_name, r['last_name'] AS last_name, r['ssn'] AS ssn, r['dob'] AS dob,
    r['email'] AS email, r['phone_number'] AS phone_number, r['address'] AS address,
    r['income'] AS income, r['credit_score'] AS credit_score,
    r['relationship_to_borrower'] AS relationship_to_borrower
FROM fitting_records
WHERE table_name = 'borrowers_data'
