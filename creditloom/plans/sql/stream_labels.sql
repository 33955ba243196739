-- Each loan's label and line counts after all performance files have come.
-- uses: judged_performance_lines
SELECT loan_sequence_number, bool_or(bad)::INTEGER AS label, count(*) AS line_count, count(*) FILTER (bad) AS bad_lines
FROM judged_performance_lines
WHERE loan_sequence_number IS NOT NULL
GROUP BY loan_sequence_number
