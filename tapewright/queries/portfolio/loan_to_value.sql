WITH assets AS (
    SELECT loan_id, collateral_value
    FROM collateral
    WHERE collateral_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, vin_or_property_id
        ORDER BY ingestion_timestamp DESC, collateral_value DESC
    ) = 1
)
SELECT loan_id, remaining_balance, count(*) AS n_assets, sum(collateral_value) AS collateral_total,
    CAST(remaining_balance AS DOUBLE) / CAST(collateral_total AS DOUBLE) AS ltv
FROM assets JOIN loans USING (loan_id)
WHERE is_current
GROUP BY loan_id, remaining_balance
