-- Each unbroken run of late months, and how it ended.
-- uses: settled_months
WITH runs AS (
    SELECT loan_sequence_number, min(reporting_period) AS start_period, max(reporting_period) AS end_period,
        count(*)::INTEGER AS spell_months, max(months_late) AS worst_months_late, max(month_no) + 1 AS month_no
    FROM (
        SELECT *, month_no - row_number() OVER (PARTITION BY loan_sequence_number ORDER BY month_no) AS run
        FROM settled_months WHERE state LIKE 'late%'
    )
    GROUP BY loan_sequence_number, run
)
SELECT loan_sequence_number,
    (row_number() OVER (PARTITION BY loan_sequence_number ORDER BY start_period))::INTEGER AS spell_number,
    start_period, end_period, spell_months, worst_months_late,
    CASE WHEN state IS NULL THEN 'unknown' WHEN state = 'current' THEN 'cured' ELSE state END AS ending
FROM runs LEFT JOIN settled_months USING (loan_sequence_number, month_no)
