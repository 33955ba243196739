-- The loans that each validity rule removes per quarter, and their defaults.
-- uses: judged_loans, loan_labels
SELECT source_quarter, rule_name, count(*) AS loans, count(*) FILTER (fails) AS failing,
    count(*) FILTER (failed = [rule_name]) AS failing_alone, count(label) FILTER (fails) AS failing_labelled,
    count(*) FILTER (fails AND label = 1) AS failing_defaults, avg(label) FILTER (fails) AS failing_default_rate
FROM (
    SELECT *, list_contains(failed, rule_name) AS fails
    FROM (
        SELECT source_quarter, failed, label, unnest([
            'credit_score', 'first_time_homebuyer_flag', 'number_of_units', 'occupancy_status', 'dti', 'channel',
            'loan_purpose'
        ]) AS rule_name
        FROM judged_loans LEFT JOIN loan_labels USING (loan_sequence_number)
        WHERE origin = 'archive'
    )
)
GROUP BY ALL
