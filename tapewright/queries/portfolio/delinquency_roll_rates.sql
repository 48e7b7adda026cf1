WITH monthly AS (
    SELECT loan_id, CAST(date_trunc('month', last_reported_date) AS DATE) AS report_month,
        delinquency_status AS status
    FROM reports
    WHERE loan_id IS NOT NULL AND delinquency_status IS NOT NULL AND last_reported_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, report_month
        ORDER BY last_reported_date DESC, ingestion_timestamp DESC, delinquency_status DESC
    ) = 1
)
SELECT a.report_month AS from_month, a.status AS from_status, b.status AS to_status,
    count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY from_month, from_status) AS share
FROM monthly a
JOIN monthly b ON b.loan_id = a.loan_id AND b.report_month = a.report_month + INTERVAL 1 MONTH
GROUP BY from_month, from_status, to_status
