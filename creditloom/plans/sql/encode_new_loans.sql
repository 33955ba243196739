-- The feature rows of the new loans, under the archive's category values.
-- uses: encoded_loans
SELECT * EXCLUDE (origin) FROM encoded_loans WHERE origin = 'feed'
