-- The numbers of performance lines that match an origination only without spaces and regardless of case.
-- uses: origination_file_load, stream_labels
SELECT stray.loan_sequence_number AS reported_number, stray.line_count, loan.loan_sequence_number,
    count(*) OVER (PARTITION BY stray.loan_sequence_number) AS candidates, own.label,
    stray.label = 1 AND own.label IS DISTINCT FROM 1 AS hides_default
FROM stream_labels AS stray
JOIN (SELECT DISTINCT loan_sequence_number FROM origination_file_load) AS loan
    ON upper(trim(loan.loan_sequence_number, ' ')) = upper(trim(stray.loan_sequence_number, ' '))
LEFT JOIN stream_labels AS own ON own.loan_sequence_number = loan.loan_sequence_number
WHERE NOT EXISTS (FROM origination_file_load AS known WHERE known.loan_sequence_number = stray.loan_sequence_number)
QUALIFY row_number() OVER (PARTITION BY stray.loan_sequence_number ORDER BY loan.loan_sequence_number) = 1
