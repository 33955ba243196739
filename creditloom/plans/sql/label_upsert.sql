-- Each loan's label before 2023 and over the whole history.
-- uses: judged_history
SELECT *,
    CASE WHEN old_label IS NULL THEN 'inserted' WHEN old_label <> label THEN 'flipped' ELSE 'unchanged' END AS change
FROM (
    SELECT loan_sequence_number, max(bad::INTEGER) FILTER (received_utc < TIMESTAMP '2023-01-01') AS old_label,
        max(bad::INTEGER) AS label
    FROM judged_history GROUP BY loan_sequence_number
)
