-- How fast each origination quarter pays off.
-- uses: settled_months
SELECT *, paid_off_balance::DOUBLE / opening_balance::DOUBLE AS monthly_rate,
    1 - power(1 - paid_off_balance::DOUBLE / opening_balance::DOUBLE, 12) AS annual_rate
FROM (
    SELECT source_quarter, b.reporting_period, count(*) AS loans, sum(a.balance)::DECIMAL(24, 2) AS opening_balance,
        count(*) FILTER (b.zero_balance_code = '01') AS paid_off_loans,
        coalesce(sum(a.balance) FILTER (b.zero_balance_code = '01'), 0)::DECIMAL(24, 2) AS paid_off_balance
    FROM settled_months AS a
    JOIN settled_months AS b ON b.loan_sequence_number = a.loan_sequence_number AND b.month_no = a.month_no + 1
    JOIN originations ON originations.loan_sequence_number = a.loan_sequence_number
    WHERE a.zero_balance_code IS NULL AND a.balance > 0
    GROUP BY source_quarter, b.reporting_period
)
