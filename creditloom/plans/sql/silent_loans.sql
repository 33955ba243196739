-- The open loans with label 0 whose last month lies three or more months before the latest of all.
-- uses: last_months, loan_labels
SELECT loan_sequence_number, reporting_period AS last_period,
    (SELECT max(month_no) FROM last_months) - month_no AS silent_months, state, balance
FROM last_months JOIN loan_labels USING (loan_sequence_number)
WHERE is_open AND label = 0 AND silent_months >= 3
