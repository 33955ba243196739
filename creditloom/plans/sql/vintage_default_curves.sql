-- Each quarter's cumulative default rate by age.
-- uses: loan_outcomes
SELECT source_quarter, step::INTEGER AS age, count(*) AS cohort_loans,
    count(*) FILTER (outcome = 'default' AND loan.age = step) AS new_defaults,
    count(*) FILTER (outcome = 'default' AND loan.age <= step) AS cumulative_defaults,
    count(*) FILTER (outcome = 'default' AND loan.age <= step) / count(*) AS cumulative_rate
FROM (SELECT source_quarter, unnest(generate_series(1, max(age))) AS step FROM loan_outcomes GROUP BY source_quarter)
JOIN loan_outcomes AS loan USING (source_quarter)
GROUP BY source_quarter, step
