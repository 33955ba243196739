-- The loans of every origin with the rules they fail: the archive as first published, as corrected
-- and as of a past moment, the feed of new loans, and the raw files.
-- uses: originations_upsert, origination_versions, origination_file_load
SELECT *, len(failed) = 0 AS valid
FROM (
    SELECT *, list_filter([
        CASE WHEN credit_score IS NULL OR credit_score NOT BETWEEN 301 AND 850 THEN 'credit_score' END,
        CASE WHEN first_time_homebuyer_flag = '9' THEN 'first_time_homebuyer_flag' END,
        CASE WHEN number_of_units IS NULL OR number_of_units >= 5 THEN 'number_of_units' END,
        CASE WHEN occupancy_status = '9' THEN 'occupancy_status' END,
        CASE WHEN dti = 999 THEN 'dti' END,
        CASE WHEN channel = '9' THEN 'channel' END,
        CASE WHEN loan_purpose = '9' THEN 'loan_purpose' END
    ], lambda name: name IS NOT NULL) AS failed
    FROM (
        SELECT 'archive' AS origin, * FROM originations
        UNION ALL BY NAME SELECT 'corrected' AS origin, * FROM originations_upsert
        UNION ALL BY NAME SELECT DISTINCT 'feed' AS origin, * FROM new_originations
        UNION ALL BY NAME SELECT 'files' AS origin, * FROM origination_file_load
        UNION ALL BY NAME SELECT 'past' AS origin, * FROM origination_versions
        WHERE coalesce(valid_from <= '2023-06-01 00:00:00+00', true)
            AND coalesce(valid_to > '2023-06-01 00:00:00+00', true)
    )
)
