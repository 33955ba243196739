-- Each lender's defaults against those expected of loans of the same quarter and score band.
-- uses: labelled_loans
SELECT seller, count(*) AS loans, sum(label)::BIGINT AS defaults, sum(peer_rate) AS expected_defaults,
    sum(label) / nullif(sum(peer_rate), 0) AS default_ratio
FROM (
    SELECT nullif(lower(trim(seller_name, ' ')), '') AS seller, label,
        avg(label) OVER (PARTITION BY source_quarter, credit_score // 50) AS peer_rate
    FROM labelled_loans
)
GROUP BY seller
