-- The loans and defaults known at the end of each month with deliveries, and the defaults still hidden.
-- uses: judged_history
WITH dated AS (SELECT *, strftime(received_utc, '%Y%m') AS came FROM judged_history)
SELECT as_of_period, known_loans, known_defaults, true_defaults - known_defaults AS hidden_defaults
FROM (
    SELECT as_of_period,
        (SELECT count(DISTINCT loan_sequence_number) FROM dated WHERE came <= as_of_period) AS known_loans,
        (SELECT count(DISTINCT loan_sequence_number) FROM dated WHERE bad AND came <= as_of_period) AS known_defaults,
        (SELECT count(DISTINCT loan_sequence_number) FROM dated
            WHERE bad AND (came <= as_of_period OR (month_no IS NOT NULL AND reporting_period <= as_of_period)))
            AS true_defaults
    FROM (SELECT DISTINCT came AS as_of_period FROM dated)
)
