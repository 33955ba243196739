-- The loan months that the early warning model learns from, and whether default follows within six months.
-- uses: trailing_payment_features, train_test_split
SELECT loan_sequence_number, split, late_months_12, state = 'late_1' AS late_1, state = 'late_2' AS late_2,
    (EXISTS (
        SELECT * FROM settled_months AS later
        WHERE later.loan_sequence_number = this.loan_sequence_number AND later.state IN ('late_3', 'lost')
            AND later.month_no - this.month_no BETWEEN 1 AND 6
    ))::INTEGER AS label
FROM settled_months AS this
JOIN trailing_payment_features USING (loan_sequence_number, reporting_period, state)
JOIN train_test_split USING (loan_sequence_number)
WHERE state IN ('current', 'late_1', 'late_2') AND month_no + 6 <= (SELECT max(month_no) FROM settled_months)
