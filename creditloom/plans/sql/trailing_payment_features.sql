-- Every loan month's payment behaviour over the past year.
-- uses: settled_months
SELECT a.loan_sequence_number, a.reporting_period, a.state,
    (count(*) FILTER (a.month_no - b.month_no < 12))::INTEGER AS reported_months_12,
    (count(*) FILTER (a.month_no - b.month_no < 12 AND b.months_late >= 1))::INTEGER AS late_months_12,
    greatest(max(b.months_late) FILTER (a.month_no - b.month_no < 12), 0) AS worst_months_late_12,
    min(a.month_no - b.month_no) FILTER (b.months_late >= 1) AS months_since_late,
    (max(a.balance - b.balance) FILTER (a.month_no - b.month_no = 12))::DECIMAL(15, 2) AS balance_change_12
FROM settled_months AS a
JOIN settled_months AS b ON b.loan_sequence_number = a.loan_sequence_number AND b.month_no <= a.month_no
GROUP BY a.loan_sequence_number, a.reporting_period, a.state
