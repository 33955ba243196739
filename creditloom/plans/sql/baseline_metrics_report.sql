-- The accuracies and the F1 of the two baseline rules.
-- uses: baseline_predictions
SELECT model, metric, coalesce(value, 0) AS value
FROM (
    SELECT model, unnest(['train_score', 'test_score', 'f1']) AS metric, unnest([
        avg((label = prediction)::INTEGER) FILTER (split = 'train'),
        avg((label = prediction)::INTEGER) FILTER (split = 'test'),
        2 * sum(label * prediction) FILTER (split = 'test') / nullif(sum(label + prediction) FILTER (split = 'test'), 0)
    ]) AS value
    FROM (VALUES ('never'), ('low_score')) AS rules (model) LEFT JOIN baseline_predictions USING (model)
    GROUP BY model
)
