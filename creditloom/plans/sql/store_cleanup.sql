-- The loan months by period, as they stood after each of the last three years in which rows came.
-- uses: judged_history
WITH kept AS (
    SELECT DISTINCT year(received_utc)::INTEGER AS version_year FROM judged_history ORDER BY version_year DESC LIMIT 3
), months AS (
    SELECT version_year, reporting_period, balance,
        CASE WHEN loss_code THEN true WHEN zero_balance_code IS NULL THEN months_late >= 3 END AS is_bad
    FROM kept JOIN judged_history ON year(received_utc) <= version_year
    WHERE month_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY version_year, loan_sequence_number, reporting_period
        ORDER BY received_at DESC, months_late DESC, zero_balance_code DESC NULLS LAST, balance DESC NULLS LAST
    ) = 1
)
SELECT version_year, reporting_period, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
    coalesce(sum(balance), 0)::DECIMAL(24, 2) AS balance,
    (SELECT count(*) FROM judged_history WHERE month_no IS NULL) AS quarantined_rows
FROM months
GROUP BY version_year, reporting_period
