WITH terms AS (
    SELECT * FROM labelled_loans WHERE is_current
), broken (loan_id, rule_name) AS (
    SELECT loan_id, 'matures_before_origination' FROM terms WHERE maturity_date < origination_date
    UNION ALL
    SELECT loan_id, 'balance_above_amount' FROM terms WHERE remaining_balance > loan_amount
    UNION ALL
    SELECT loan_id, 'closed_with_balance' FROM terms
    WHERE loan_status = 'closed' AND remaining_balance > 0
    UNION ALL
    SELECT DISTINCT loan_id, 'paid_before_origination' FROM terms JOIN payments USING (loan_id)
    WHERE payment_date < origination_date
    UNION ALL
    SELECT loan_id, 'no_borrower' FROM terms ANTI JOIN borrowers USING (loan_id)
    UNION ALL
    SELECT loan_id, 'no_agreement' FROM terms
    ANTI JOIN (
        SELECT loan_id FROM papers
        WHERE regexp_full_match(lower(document_type), '[ \t\r\n]*agreement[ \t\r\n]*')
    ) USING (loan_id)
    UNION ALL
    SELECT loan_id, 'no_collateral' FROM terms ANTI JOIN collateral USING (loan_id)
    WHERE loan_type IN ('auto', 'home_equity', 'mortgage')
)
SELECT loan_id, rule_name, remaining_balance FROM broken JOIN terms USING (loan_id)
