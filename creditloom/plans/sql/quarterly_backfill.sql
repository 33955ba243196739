-- What each quarter's raw files give when they are prepared on their own.
-- uses: judged_loans, judged_performance_lines
WITH kept AS (
    SELECT * FROM judged_loans WHERE origin = 'files' AND valid
), labelled AS (
    SELECT source_quarter, loan_sequence_number, bool_or(bad) AS bad FROM judged_performance_lines GROUP BY ALL
), joined AS (
    SELECT * FROM kept JOIN labelled USING (source_quarter, loan_sequence_number)
)
SELECT name AS source_quarter,
    (SELECT count(*) FROM kept WHERE source_quarter = name) AS feature_rows,
    (SELECT count(DISTINCT occupancy_status) + count(DISTINCT channel) + count(DISTINCT loan_purpose)
        FROM kept WHERE source_quarter = name)::INTEGER AS indicator_columns,
    (SELECT count(*) FROM labelled WHERE source_quarter = name) AS label_rows,
    (SELECT count(*) FROM labelled WHERE source_quarter = name AND bad) AS defaults,
    (SELECT count(*) FROM joined WHERE source_quarter = name) AS joined_rows,
    (SELECT count(*) FROM joined WHERE source_quarter = name AND bad) AS joined_defaults
FROM (SELECT source_quarter AS name FROM origination_lines UNION SELECT source_quarter FROM performance_lines)
