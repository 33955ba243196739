-- Every step of an open loan from one calendar month to the next.
-- uses: settled_months
SELECT a.loan_sequence_number, a.reporting_period, a.state AS from_state, b.state AS to_state, a.balance
FROM settled_months AS a
JOIN settled_months AS b ON b.loan_sequence_number = a.loan_sequence_number AND b.month_no = a.month_no + 1
WHERE a.state NOT IN ('lost', 'closed')
