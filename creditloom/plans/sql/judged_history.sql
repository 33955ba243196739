-- Every delivered monthly row, with its status, period and balance read, and whether it shows a default.
SELECT *, coalesce(parsed_status, 0) AS months_late, coalesce(parsed_status, 0) >= 3 OR loss_code AS bad
FROM (
    SELECT *,
        try_cast(regexp_extract(delinquency_status, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER)
            AS parsed_status,
        coalesce(zero_balance_code IN ('03', '06', '09'), false) AS loss_code,
        CASE WHEN regexp_full_match(reporting_period, '[0-9]{4}(0[1-9]|1[012])')
            THEN left(reporting_period, 4)::INTEGER * 12 + right(reporting_period, 2)::INTEGER END AS month_no,
        CASE WHEN regexp_full_match(current_upb, '[0-9]{1,12}(\.[0-9][0-9]?)?')
            THEN current_upb::DECIMAL(14, 2) END AS balance,
        make_timestamp(epoch_us(received_at)) AS received_utc
    FROM monthly_performance
)
