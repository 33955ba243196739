-- Each loan's last month, and whether the loan is open: no month has closed it.
-- uses: settled_months
SELECT *, count(zero_balance_code) OVER loan = 0 AS is_open
FROM settled_months
WINDOW loan AS (PARTITION BY loan_sequence_number)
QUALIFY month_no = max(month_no) OVER loan
