-- The archive's valid loans that have a label.
-- uses: judged_loans, loan_labels
SELECT * FROM judged_loans JOIN loan_labels USING (loan_sequence_number) WHERE origin = 'archive' AND valid
