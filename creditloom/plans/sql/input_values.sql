-- One row per loan of the training set and model input.
-- uses: training_set, train_test_split, input_names
SELECT loan_sequence_number, label, split, unnest((SELECT names FROM input_names)) AS input_name,
    unnest(
        [credit_score, first_time_homebuyer_flag, number_of_units, dti, original_interest_rate,
            original_loan_term, log_rate_prod_term, original_upb]
        || regexp_extract_all(indicators, '[01]')::DOUBLE[]
    ) AS value
FROM training_set JOIN train_test_split USING (loan_sequence_number, label)
