-- The labelled loans that have all model inputs.
-- uses: model_inputs, loan_labels
SELECT * EXCLUDE (origin) FROM loan_labels JOIN model_inputs USING (loan_sequence_number) WHERE origin = 'archive'
