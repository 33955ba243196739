-- The loans after each one's latest correction.
WITH deciding AS (
    SELECT * FROM origination_corrections
    QUALIFY row_number() OVER (PARTITION BY loan_sequence_number ORDER BY released_at DESC, correction_id DESC) = 1
)
SELECT loan_sequence_number, source_quarter, credit_score, first_time_homebuyer_flag, number_of_units,
    occupancy_status, dti, original_upb, original_interest_rate, channel, loan_purpose, original_loan_term,
    harp_indicator, correction_id
FROM (
    SELECT * FROM originations ANTI JOIN deciding USING (loan_sequence_number)
    UNION ALL BY NAME
    SELECT deciding.*, source_quarter FROM deciding LEFT JOIN originations USING (loan_sequence_number)
    WHERE change_type <> 'D'
)
