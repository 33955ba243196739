-- Each defaulted loan's alert, when deliveries come in order of receipt.
-- uses: judged_history
SELECT report.loan_sequence_number, reporting_period, received_at,
    loan.loan_sequence_number IS NOT NULL AS known_loan, seller_name, original_upb
FROM judged_history AS report
LEFT JOIN originations AS loan ON loan.loan_sequence_number = report.loan_sequence_number
WHERE bad
QUALIFY row_number() OVER (
    PARTITION BY report.loan_sequence_number ORDER BY received_at, reporting_period NULLS FIRST
) = 1
