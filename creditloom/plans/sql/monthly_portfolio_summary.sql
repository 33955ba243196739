-- The book's size, delinquency and first defaults in each period.
-- uses: settled_months
SELECT reporting_period, count(*) FILTER (zero_balance_code IS NULL) AS open_loans,
    coalesce(sum(balance) FILTER (zero_balance_code IS NULL), 0)::DECIMAL(24, 2) AS open_balance,
    count(*) FILTER (state LIKE 'late%') AS late_loans, count(*) FILTER (state = 'late_3') AS serious_loans,
    avg((state = 'late_3')::INTEGER) FILTER (zero_balance_code IS NULL) AS serious_rate,
    count(*) FILTER (state = 'lost') AS lost_loans, count(*) FILTER (state = 'closed') AS closed_loans,
    count(*) FILTER (month_no = first_default) AS first_defaults
FROM (
    SELECT *,
        min(month_no) FILTER (state IN ('late_3', 'lost')) OVER (PARTITION BY loan_sequence_number) AS first_default
    FROM settled_months
)
GROUP BY reporting_period
