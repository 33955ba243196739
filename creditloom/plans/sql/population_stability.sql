-- The shares of old and new loans per bin, and the stability index per field.
-- uses: binned_loans
WITH counts AS (
    SELECT field, bin, count(*) FILTER (origin = 'archive') AS old_loans, count(*) FILTER (origin = 'feed') AS new_loans
    FROM binned_loans WHERE origin IN ('archive', 'feed') GROUP BY ALL
), shares AS (
    SELECT *, greatest(old_loans / nullif(sum(old_loans) OVER (PARTITION BY field), 0), 0.0001) AS old_share,
        greatest(new_loans / nullif(sum(new_loans) OVER (PARTITION BY field), 0), 0.0001) AS new_share
    FROM counts
)
SELECT *, sum((new_share - old_share) * ln(new_share / old_share)) OVER (PARTITION BY field) AS stability_index
FROM shares
