-- What the two baseline rules predict for each loan of the training set.
-- uses: train_test_split
SELECT split, label, unnest(['never', 'low_score']) AS model, unnest([0, (credit_score < 660)::INTEGER]) AS prediction
FROM train_test_split JOIN originations USING (loan_sequence_number)
