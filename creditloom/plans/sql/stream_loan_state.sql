-- Each loan's latest month, its first period and its worst status.
-- uses: settled_months
SELECT loan_sequence_number, reporting_period, months_late, balance, state, first_period, worst_months_late
FROM settled_months
JOIN (
    SELECT loan_sequence_number, max(reporting_period) AS reporting_period, min(reporting_period) AS first_period,
        greatest(max(months_late), 0) AS worst_months_late
    FROM judged_history WHERE month_no IS NOT NULL GROUP BY loan_sequence_number
) USING (loan_sequence_number, reporting_period)
