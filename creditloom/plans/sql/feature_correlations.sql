-- The Pearson correlation of every pair among the model inputs and the label.
-- uses: input_values
WITH variables AS (
    SELECT loan_sequence_number, input_name, value FROM input_values
    UNION ALL SELECT loan_sequence_number, 'label', label FROM training_set
), measured AS (
    SELECT a.input_name AS name_a, b.input_name AS name_b, corr(a.value, b.value) AS correlation
    FROM variables AS a JOIN variables AS b USING (loan_sequence_number)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT name_a, name_b, correlation, (SELECT count(*) FROM training_set) AS loans
FROM (
    SELECT name_a, unnest(names || ['label']) AS name_b
    FROM (SELECT *, unnest(names || ['label']) AS name_a FROM input_names)
)
LEFT JOIN measured USING (name_a, name_b)
WHERE name_a < name_b
