WITH pledges AS (
    SELECT loan_id, collateral_value, ingestion_timestamp AS valued_at,
        upper(regexp_replace(vin_or_property_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS asset_ref
    FROM collateral
    WHERE regexp_matches(vin_or_property_id, '[1-9]')
), debts AS (
    SELECT asset_ref, count(*) AS n_loans, sum(remaining_balance) AS balance_total
    FROM (SELECT DISTINCT asset_ref, loan_id FROM pledges) JOIN loans USING (loan_id)
    WHERE is_current AND remaining_balance > 0
    GROUP BY asset_ref
), valuations AS (
    SELECT asset_ref, collateral_value AS asset_value
    FROM pledges
    WHERE collateral_value > 0
    QUALIFY row_number() OVER (PARTITION BY asset_ref ORDER BY valued_at DESC, asset_value DESC) = 1
)
SELECT *, CAST(balance_total AS DOUBLE) / CAST(asset_value AS DOUBLE) AS combined_ltv
FROM debts LEFT JOIN valuations USING (asset_ref)
WHERE n_loans > 1
