-- Every raw status and code, and how the label rule reads it.
-- uses: judged_history
SELECT 'delinquency_status' AS field, delinquency_status AS raw_value, count(*) AS row_count,
    count(DISTINCT loan_sequence_number) AS loans, max(parsed_status) AS parsed, bool_or(months_late >= 3) AS is_bad
FROM judged_history GROUP BY delinquency_status
UNION ALL
SELECT 'zero_balance_code', zero_balance_code, count(*), count(DISTINCT loan_sequence_number), NULL, bool_or(loss_code)
FROM judged_history GROUP BY zero_balance_code
