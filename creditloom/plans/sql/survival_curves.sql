-- Survival and cumulative default incidence by credit score band.
-- uses: loan_outcomes
WITH banded AS (
    SELECT (credit_score // 50 * 50)::INTEGER AS score_band, age, outcome
    FROM loan_outcomes JOIN originations USING (loan_sequence_number)
    WHERE credit_score BETWEEN 301 AND 850
), endings AS (
    SELECT score_band, age,
        (SELECT count(*) FROM banded AS other WHERE other.score_band = loan.score_band AND other.age >= loan.age)
            AS at_risk,
        count(*) FILTER (outcome = 'default') AS defaults, count(*) FILTER (outcome = 'closed') AS closings,
        count(*) FILTER (outcome = 'open') AS censored
    FROM banded AS loan GROUP BY score_band, age
), surviving AS (
    SELECT *, product(1 - (defaults + closings) / at_risk) OVER ages AS survival,
        product(1 - (defaults + closings) / at_risk)
            OVER (ages ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM endings WINDOW ages AS (PARTITION BY score_band ORDER BY age)
)
SELECT * EXCLUDE (earlier),
    sum(defaults / at_risk * coalesce(earlier, 1)) OVER (PARTITION BY score_band ORDER BY age) AS default_incidence
FROM surviving
