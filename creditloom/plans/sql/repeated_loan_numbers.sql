-- The loan numbers on several readable origination lines. A value in a list counts as distinct even if it is null.
-- uses: origination_file_load
SELECT loan_sequence_number, sum(copies)::BIGINT AS line_count, count(*) AS variants,
    concat_ws(
        ',',
        if(count(DISTINCT [credit_score]) > 1, 'credit_score', NULL),
        if(count(DISTINCT [first_time_homebuyer_flag]) > 1, 'first_time_homebuyer_flag', NULL),
        if(count(DISTINCT [number_of_units]) > 1, 'number_of_units', NULL),
        if(count(DISTINCT [occupancy_status]) > 1, 'occupancy_status', NULL),
        if(count(DISTINCT [dti]) > 1, 'dti', NULL),
        if(count(DISTINCT [original_upb]) > 1, 'original_upb', NULL),
        if(count(DISTINCT [original_interest_rate]) > 1, 'original_interest_rate', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [loan_purpose]) > 1, 'loan_purpose', NULL),
        if(count(DISTINCT [original_loan_term]) > 1, 'original_loan_term', NULL),
        if(count(DISTINCT [harp_indicator]) > 1, 'harp_indicator', NULL)
    ) AS conflicting_fields
FROM (SELECT * EXCLUDE (source_quarter), count(*) AS copies FROM origination_file_load GROUP BY ALL)
WHERE loan_sequence_number IS NOT NULL
GROUP BY loan_sequence_number
HAVING sum(copies) > 1
