SELECT object_key, r['loan_id'] AS loan_id, r['payment_date'] AS payment_date,
    r['payment_amount'] AS payment_amount
FROM fitting_records
WHERE table_name = 'payment_history'
