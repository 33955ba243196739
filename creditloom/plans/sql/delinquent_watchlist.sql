-- The twenty largest loans per property state that are behind in the latest period.
-- uses: settled_months
SELECT property_state,
    (row_number() OVER (PARTITION BY property_state ORDER BY balance DESC, loan_sequence_number))::INTEGER AS place,
    loan_sequence_number, reporting_period, balance, months_late
FROM settled_months JOIN originations USING (loan_sequence_number)
WHERE month_no = (SELECT max(month_no) FROM settled_months) AND state LIKE 'late%' AND balance IS NOT NULL
QUALIFY place <= 20
