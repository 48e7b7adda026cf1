SELECT k.loan_id, k.collateral_type, k.collateral_value, k.vin_or_property_id
FROM collateral k
LEFT JOIN loans l ON l.loan_id = k.loan_id
LEFT JOIN borrowers b ON b.loan_id = l.loan_id
LEFT JOIN co_borrowers c ON c.loan_id = b.loan_id
