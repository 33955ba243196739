-- The test confusion matrices of the two baseline rules.
-- uses: baseline_predictions
SELECT model, label, prediction, count(split) AS n,
    coalesce(count(split) / nullif(sum(count(split)) OVER (PARTITION BY model, label), 0), 0) AS rate
FROM (
    SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (VALUES ('never'), ('low_score')) AS rules (model)
)
LEFT JOIN (SELECT * FROM baseline_predictions WHERE split = 'test') USING (model, label, prediction)
GROUP BY model, label, prediction
