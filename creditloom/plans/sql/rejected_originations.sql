-- The archive's loans that fail a validity rule.
-- uses: judged_loans
SELECT loan_sequence_number, source_quarter, array_to_string(failed, ',') AS failed_rules,
    len(failed)::INTEGER AS failure_count
FROM judged_loans
WHERE origin = 'archive' AND NOT valid
