-- The loan numbers with at least a hundredth of all monthly rows.
SELECT loan_sequence_number, count(*) AS estimated_rows, count(*) / sum(count(*)) OVER () AS estimated_share,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM monthly_performance
GROUP BY loan_sequence_number
QUALIFY 100 * estimated_rows >= total_rows
