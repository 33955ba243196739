-- Each open loan's last balance, and the original balance with interest less the instalments with theirs.
-- uses: last_months
WITH scheduled AS (
    SELECT *, original_interest_rate / 1200 AS rate,
        try_cast(left(first_payment_period, 4) AS BIGINT) * 12 + try_cast(right(first_payment_period, 2) AS BIGINT)
            AS first_month,
        least(greatest(month_no - first_month + 1 - greatest(months_late, 0), 0), original_loan_term) AS payments,
        original_upb * rate / (1 - pow(1 + rate, -original_loan_term)) AS instalment
    FROM last_months JOIN originations USING (loan_sequence_number)
    WHERE original_upb > 0 AND original_loan_term > 0
        AND original_interest_rate >= 0 AND regexp_full_match(first_payment_period, '[0-9]{4}(0[1-9]|1[012])')
)
SELECT loan_sequence_number, last_months.reporting_period,
    CASE WHEN loan_sequence_number NOT IN (SELECT loan_sequence_number FROM originations) THEN 'unknown_loan'
        WHEN payments IS NULL THEN 'no_schedule' WHEN last_months.balance IS NULL THEN 'no_balance' ELSE 'compared'
    END AS status,
    payments, last_months.balance,
    round(CASE WHEN rate = 0 THEN original_upb * (1 - payments / original_loan_term)
        ELSE original_upb * pow(1 + rate, payments) - instalment * (pow(1 + rate, payments) - 1) / rate
    END, 2) AS scheduled_balance,
    (last_months.balance - scheduled_balance) / original_upb AS gap_share
FROM last_months LEFT JOIN scheduled USING (loan_sequence_number)
WHERE last_months.is_open
