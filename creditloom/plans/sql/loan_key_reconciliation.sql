-- What became of every loan number on its way to the training set.
-- uses: judged_loans, training_set
SELECT source_quarter,
    CASE WHEN valid IS NULL THEN 'no_origination' WHEN NOT valid THEN 'invalid' WHEN n IS NULL THEN 'no_history'
        WHEN loan_sequence_number NOT IN (SELECT loan_sequence_number FROM training_set) THEN 'null_input'
        ELSE 'used' END AS fate,
    count(*) AS loans, coalesce(sum(n), 0)::BIGINT AS monthly_rows, count(*) FILTER (bad) AS defaults
FROM (SELECT * FROM judged_loans WHERE origin = 'archive')
FULL JOIN (SELECT loan_sequence_number, count(*) AS n, bool_or(bad) AS bad FROM judged_history GROUP BY ALL)
    USING (loan_sequence_number)
GROUP BY 1, 2
