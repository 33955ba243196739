-- Whether each loan of the history ever defaulted.
-- uses: judged_history
SELECT loan_sequence_number, bool_or(bad)::INTEGER AS label FROM judged_history GROUP BY loan_sequence_number
