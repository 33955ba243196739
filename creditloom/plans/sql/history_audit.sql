-- Each loan's repeats, gaps, conflicts and reports after closing.
-- uses: judged_history
SELECT loan_sequence_number, count(*) AS row_count,
    count(*) - count(DISTINCT [
        reporting_period, current_upb, delinquency_status, loan_age, remaining_months, repurchase_flag,
        modification_flag, zero_balance_code, zero_balance_period, current_interest_rate
    ]) AS repeated_rows,
    count(*) - count(month_no) AS odd_period_rows,
    count(DISTINCT month_no)::INTEGER AS reported_months,
    coalesce(max(month_no) - min(month_no) + 1 - count(DISTINCT month_no), 0)::INTEGER AS missing_months,
    (count(DISTINCT month_no) FILTER (statuses > 1))::INTEGER AS conflicting_months,
    (count(DISTINCT month_no) FILTER (month_no > closed_in))::INTEGER AS months_after_closing
FROM (
    SELECT *, count(DISTINCT delinquency_status) OVER (PARTITION BY loan_sequence_number, month_no) AS statuses,
        min(month_no) FILTER (zero_balance_code IS NOT NULL) OVER (PARTITION BY loan_sequence_number) AS closed_in
    FROM judged_history
)
GROUP BY loan_sequence_number
