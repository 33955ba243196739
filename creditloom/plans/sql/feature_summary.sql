-- Each model input's distribution by split and label.
-- uses: input_values
SELECT input_name, split, label, count(*) AS loans, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM input_values
GROUP BY ALL
