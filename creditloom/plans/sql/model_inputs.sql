-- The model inputs of every valid loan that has all of them.
-- uses: encoded_loans
SELECT origin, loan_sequence_number, credit_score::DOUBLE AS credit_score,
    first_time_homebuyer_flag::DOUBLE AS first_time_homebuyer_flag, number_of_units::DOUBLE AS number_of_units,
    dti::DOUBLE AS dti, original_interest_rate, original_loan_term::DOUBLE AS original_loan_term, log_rate_prod_term,
    original_upb, occupancy_onehot || channel_onehot || purpose_onehot AS indicators
FROM encoded_loans
WHERE dti IS NOT NULL AND log_rate_prod_term IS NOT NULL AND original_upb IS NOT NULL
