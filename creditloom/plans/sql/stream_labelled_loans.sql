-- The distinct valid loans of the raw files that have a label.
-- uses: judged_loans, label_job
SELECT DISTINCT loan_sequence_number, credit_score, first_time_homebuyer_flag, number_of_units, occupancy_status, dti,
    original_upb, original_interest_rate, channel, loan_purpose, original_loan_term, harp_indicator, label
FROM judged_loans JOIN label_job USING (loan_sequence_number)
WHERE origin = 'files' AND valid
