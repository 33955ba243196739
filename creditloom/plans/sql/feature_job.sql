-- The feature rows of the raw origination files.
-- uses: encoded_loans
SELECT * EXCLUDE (origin, unseen_values) FROM encoded_loans WHERE origin = 'files'
