-- Each model input's AUC, from the defaults' mid-ranks, and its Kolmogorov-Smirnov distance.
-- uses: input_values, input_names
SELECT input_name,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    max(abs(default_share - other_share)) AS ks
FROM (
    SELECT input_name, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(label) OVER rising / nullif(sum(label) OVER whole, 0) AS default_share,
        sum(1 - label) OVER rising / nullif(sum(1 - label) OVER whole, 0) AS other_share
    FROM input_values
    WINDOW whole AS (PARTITION BY input_name), rising AS (PARTITION BY input_name ORDER BY value)
)
RIGHT JOIN (SELECT unnest(names) AS input_name FROM input_names) USING (input_name)
GROUP BY input_name
