-- Every version of each loan's terms, with its time span.
WITH entries AS (
    SELECT *, 'U' AS change_type FROM originations
    UNION ALL BY NAME
    SELECT * FROM origination_corrections
    QUALIFY row_number() OVER (PARTITION BY loan_sequence_number, released_at ORDER BY correction_id DESC) = 1
), spans AS (
    SELECT *, lead(released_at) OVER (PARTITION BY loan_sequence_number ORDER BY released_at NULLS FIRST) AS valid_to
    FROM entries
)
SELECT loan_sequence_number,
    (row_number() OVER (PARTITION BY loan_sequence_number ORDER BY released_at NULLS FIRST))::INTEGER AS version,
    released_at AS valid_from, valid_to, credit_score, first_time_homebuyer_flag, number_of_units, occupancy_status,
    dti, original_upb, original_interest_rate, channel, loan_purpose, original_loan_term, harp_indicator
FROM spans
WHERE change_type <> 'D'
