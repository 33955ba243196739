-- Default rates by count and by balance for every subset of quarter and categories.
-- uses: labelled_loans
SELECT *, defaulted_upb / nullif(total_upb, 0) AS upb_default_rate
FROM (
    SELECT grouping(source_quarter, occupancy_status, channel, loan_purpose)::INTEGER AS rolled_up,
        source_quarter, occupancy_status, channel, loan_purpose,
        count(*) AS loans, sum(label)::BIGINT AS defaults, avg(label) AS default_rate,
        coalesce(sum(original_upb) FILTER (original_upb > 0), 0)::BIGINT AS total_upb,
        coalesce(sum(original_upb) FILTER (original_upb > 0 AND label = 1), 0)::BIGINT AS defaulted_upb
    FROM labelled_loans
    GROUP BY CUBE (source_quarter, occupancy_status, channel, loan_purpose)
)
WHERE loans > 0
