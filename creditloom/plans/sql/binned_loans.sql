-- One row per valid loan and field, with the bin of its unscaled value.
-- uses: judged_loans
SELECT origin, loan_sequence_number,
    unnest(['credit_score', 'dti', 'original_interest_rate', 'occupancy_status', 'channel', 'loan_purpose']) AS field,
    unnest([
        floor(credit_score / 50)::BIGINT::VARCHAR, floor(dti / 10)::BIGINT::VARCHAR,
        floor(original_interest_rate)::HUGEINT::VARCHAR, occupancy_status, channel, loan_purpose
    ]) AS bin
FROM judged_loans
WHERE valid
