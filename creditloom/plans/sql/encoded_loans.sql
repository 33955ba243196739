-- The feature row of every valid loan. Corrected and new loans use the archive's category values, others their own.
-- uses: judged_loans
WITH known AS (
    SELECT origin,
        list(DISTINCT occupancy_status ORDER BY occupancy_status) FILTER (occupancy_status IS NOT NULL) AS occupancies,
        list(DISTINCT channel ORDER BY channel) FILTER (channel IS NOT NULL) AS channels,
        list(DISTINCT loan_purpose ORDER BY loan_purpose) FILTER (loan_purpose IS NOT NULL) AS purposes
    FROM judged_loans WHERE valid GROUP BY origin
), matched AS (
    SELECT loan.*,
        list_transform(coalesce(occupancies, []), lambda v: if(v = occupancy_status, '1', '0')) AS occupancy_digits,
        list_transform(coalesce(channels, []), lambda v: if(v = channel, '1', '0')) AS channel_digits,
        list_transform(coalesce(purposes, []), lambda v: if(v = loan_purpose, '1', '0')) AS purpose_digits
    FROM judged_loans AS loan
    LEFT JOIN known ON known.origin = if(loan.origin IN ('corrected', 'feed'), 'archive', loan.origin)
    WHERE valid
)
SELECT origin, loan_sequence_number, ((credit_score::DOUBLE - 301) / 549)::FLOAT AS credit_score,
    coalesce(first_time_homebuyer_flag = 'Y', false) AS first_time_homebuyer_flag,
    number_of_units, dti, original_interest_rate, original_loan_term,
    coalesce(harp_indicator = 'Y', false) AS harp_indicator,
    coalesce(array_to_string(occupancy_digits, ''), '') AS occupancy_onehot,
    coalesce(array_to_string(channel_digits, ''), '') AS channel_onehot,
    coalesce(array_to_string(purpose_digits, ''), '') AS purpose_onehot,
    CASE WHEN original_interest_rate > -100 THEN ln(original_interest_rate / 100 + 1) * original_loan_term END
        AS log_rate_prod_term,
    CASE WHEN original_upb > 0 THEN ln(original_upb) END AS original_upb,
    (occupancy_status IS NOT NULL AND NOT list_contains(occupancy_digits, '1'))::INTEGER
        + (channel IS NOT NULL AND NOT list_contains(channel_digits, '1'))::INTEGER
        + (loan_purpose IS NOT NULL AND NOT list_contains(purpose_digits, '1'))::INTEGER AS unseen_values
FROM matched
