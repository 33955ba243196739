-- Each loan's distinct statuses and codes, and which test fired.
-- uses: judged_history
SELECT loan_sequence_number,
    coalesce(string_agg(DISTINCT delinquency_status, '|' ORDER BY delinquency_status), '') AS statuses,
    coalesce(string_agg(DISTINCT zero_balance_code, '|' ORDER BY zero_balance_code), '') AS codes,
    bool_or(months_late >= 3) AS ever_delinquent, bool_or(loss_code) AS ever_loss_code
FROM judged_history
GROUP BY loan_sequence_number
