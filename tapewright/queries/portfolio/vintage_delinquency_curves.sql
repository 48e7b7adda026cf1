WITH aged AS (
    SELECT CAST(date_trunc('quarter', origination_date) AS DATE) AS vintage,
        min(greatest(datediff('month', origination_date, last_reported_date), 0))
            FILTER (delinquency_status >= 90 AND last_reported_date IS NOT NULL) AS age,
        max(greatest(datediff('month', origination_date, last_reported_date), 0)) AS observed
    FROM loans l LEFT JOIN reports USING (loan_id)
    WHERE l.is_current AND loan_id IS NOT NULL AND origination_date IS NOT NULL
    GROUP BY loan_id, origination_date
), months AS (
    SELECT vintage, CAST(unnest(range(max(observed) + 1)) AS INT) AS months_on_book
    FROM aged
    GROUP BY vintage
)
SELECT vintage, months_on_book, count(*) FILTER (age = months_on_book) AS n_new,
    count(*) FILTER (age <= months_on_book) AS n_so_far, count(*) AS n_loans,
    n_so_far / n_loans AS share
FROM months JOIN aged USING (vintage)
GROUP BY vintage, months_on_book
