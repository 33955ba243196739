-- Whether each loan number of the raw performance files ever defaulted.
-- uses: judged_performance_lines
SELECT loan_sequence_number, bool_or(bad)::INTEGER AS label FROM judged_performance_lines GROUP BY loan_sequence_number
