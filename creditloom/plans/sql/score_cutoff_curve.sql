-- Precision, recall and false alarms at every credit score cutoff.
-- uses: train_test_split
SELECT cutoff, tp, fp, tp / (tp + fp) AS "precision", coalesce(tp / nullif(p, 0), 0) AS recall,
    coalesce(fp / nullif(n, 0), 0) AS false_positive_rate, 2 * tp / (tp + fp + p) AS f1
FROM (
    SELECT DISTINCT credit_score AS cutoff, (sum(label) OVER (ORDER BY credit_score))::BIGINT AS tp,
        (sum(1 - label) OVER (ORDER BY credit_score))::BIGINT AS fp,
        sum(label) OVER () AS p, sum(1 - label) OVER () AS n
    FROM train_test_split JOIN originations USING (loan_sequence_number)
)
