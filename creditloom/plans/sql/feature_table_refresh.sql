-- The feature rows that corrections insert, replace or delete.
-- uses: encoded_loans
SELECT * EXCLUDE (origin, unseen_values),
    CASE WHEN count(*) OVER loan = 2 THEN 'replace' WHEN origin = 'corrected' THEN 'insert' ELSE 'delete' END AS change
FROM encoded_loans
WHERE origin IN ('archive', 'corrected')
    AND loan_sequence_number IN (SELECT loan_sequence_number FROM origination_corrections)
WINDOW loan AS (PARTITION BY loan_sequence_number)
QUALIFY origin = 'corrected' OR count(*) OVER loan = 1
