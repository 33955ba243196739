-- The category values of the archive's valid loans.
-- uses: judged_loans
SELECT field, category, (row_number() OVER (PARTITION BY field ORDER BY category))::INTEGER AS ordinal,
    count(*) AS loans
FROM (
    SELECT unnest(['occupancy_status', 'channel', 'loan_purpose']) AS field,
        unnest([occupancy_status, channel, loan_purpose]) AS category
    FROM judged_loans WHERE origin = 'archive' AND valid
)
WHERE category IS NOT NULL
GROUP BY field, category
