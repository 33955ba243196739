-- The three used fields of every performance line that is not blank, and the status as a number.
SELECT *, coalesce(
    try_cast(regexp_extract(delinquency_status, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER), 0
) AS months_late
FROM (
    SELECT source_quarter, nullif(split_part(line, '|', 1), '') AS loan_sequence_number,
        nullif(split_part(line, '|', 4), '') AS delinquency_status,
        nullif(split_part(line, '|', 9), '') AS zero_balance_code
    FROM performance_lines
    WHERE replace(line, ' ', '') <> ''
)
