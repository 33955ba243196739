-- The training set from the terms that were valid, and the rows that had been received, on 1 June 2023.
-- uses: model_inputs, judged_history
SELECT * EXCLUDE (origin)
FROM (
    SELECT loan_sequence_number, max(bad::INTEGER) AS label
    FROM judged_history WHERE received_utc <= '2023-06-01' GROUP BY loan_sequence_number
)
JOIN model_inputs USING (loan_sequence_number)
WHERE origin = 'past'
