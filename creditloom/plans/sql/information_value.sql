-- Weight of evidence per bin, and information value per field.
-- uses: binned_loans, loan_labels
SELECT field, bin, loans, defaults, defaults / loans AS default_rate, ln(g / d) AS woe,
    sum((g - d) * ln(g / d)) OVER (PARTITION BY field) AS information_value
FROM (
    SELECT field, bin, count(*) AS loans, sum(label)::BIGINT AS defaults,
        (sum(label)::DOUBLE + 0.5) / nullif(sum(sum(label)) OVER (PARTITION BY field), 0) AS d,
        (sum(1 - label)::DOUBLE + 0.5) / nullif(sum(sum(1 - label)) OVER (PARTITION BY field), 0) AS g
    FROM binned_loans JOIN loan_labels USING (loan_sequence_number)
    WHERE origin = 'archive'
    GROUP BY field, bin
)
