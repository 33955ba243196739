-- The moves between states in each period.
-- uses: loan_moves
SELECT reporting_period, from_state, to_state, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY reporting_period, from_state) AS share,
    coalesce(sum(balance), 0)::DECIMAL(24, 2) AS balance
FROM loan_moves
GROUP BY reporting_period, from_state, to_state
