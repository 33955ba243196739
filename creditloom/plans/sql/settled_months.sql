-- The delivered row that counts for each loan and month, with its state.
-- uses: judged_history
SELECT loan_sequence_number, reporting_period, month_no, months_late, zero_balance_code, balance,
    CASE WHEN loss_code THEN 'lost' WHEN zero_balance_code IS NOT NULL THEN 'closed'
        WHEN months_late <= 0 THEN 'current' ELSE 'late_' || least(months_late, 3) END AS state,
    received_at
FROM judged_history
WHERE month_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_sequence_number, reporting_period
    ORDER BY received_at DESC, months_late DESC, zero_balance_code DESC NULLS LAST, balance DESC NULLS LAST
) = 1
