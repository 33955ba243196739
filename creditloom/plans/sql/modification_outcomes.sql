-- Each modified loan's first new default or closing, or else its last month.
-- uses: settled_months
WITH modified AS (
    SELECT loan_sequence_number, min(reporting_period) FILTER (month_no IS NOT NULL) AS modified_period,
        min(month_no) AS modified_month
    FROM judged_history WHERE modification_flag = 'Y' GROUP BY loan_sequence_number
), since AS (
    SELECT modified.*, reporting_period, month_no, state,
        state IN ('lost', 'closed') OR (state = 'late_3' AND month_no > modified_month) AS decides
    FROM modified LEFT JOIN settled_months
        ON settled_months.loan_sequence_number = modified.loan_sequence_number AND month_no >= modified_month
)
SELECT loan_sequence_number, modified_period,
    CASE WHEN state IS NULL THEN 'unknown' WHEN state IN ('late_3', 'lost') THEN 'default'
        WHEN state = 'closed' THEN 'closed' ELSE 'open' END AS outcome,
    reporting_period AS end_period, month_no - modified_month AS months_after
FROM since
QUALIFY row_number() OVER (PARTITION BY loan_sequence_number ORDER BY NOT decides, if(decides, month_no, -month_no)) = 1
