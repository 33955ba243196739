-- The twelve used fields of every readable origination line.
-- uses: origination_fields
SELECT source_quarter, f[20] AS loan_sequence_number, try_cast(f[1] AS BIGINT) AS credit_score,
    f[3] AS first_time_homebuyer_flag, try_cast(f[7] AS BIGINT) AS number_of_units, f[8] AS occupancy_status,
    try_cast(f[10] AS BIGINT) AS dti, try_cast(f[11] AS BIGINT) AS original_upb,
    try_cast(f[13] AS DOUBLE) AS original_interest_rate, f[14] AS channel, f[21] AS loan_purpose,
    try_cast(f[22] AS BIGINT) AS original_loan_term, f[29] AS harp_indicator
FROM origination_fields
WHERE NOT blank AND NOT malformed
