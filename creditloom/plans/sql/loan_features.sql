-- The feature rows of the archive.
-- uses: encoded_loans
SELECT * EXCLUDE (origin, unseen_values) FROM encoded_loans WHERE origin = 'archive'
