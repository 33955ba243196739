-- How many rows an import of the raw files loads, and how many it sets aside.
-- uses: origination_fields, performance_file_load
WITH lines AS (
    SELECT *, NOT malformed AND f[20] IS NOT NULL AND (
        f[12] IS NULL OR (regexp_full_match(f[12], '[+-]?[0-9]+') AND try_cast(f[12] AS BIGINT) IS NOT NULL)
    ) AS sound
    FROM origination_fields WHERE NOT blank
), loans AS (
    SELECT count(DISTINCT (
        source_quarter, try_cast(f[13] AS DOUBLE), try_cast([f[1], f[7], f[10], f[11], f[12], f[22]] AS BIGINT[]),
        [f[2], f[3], f[8], f[14], f[17], f[21], f[24], f[29]]
    )) AS variants
    FROM lines WHERE sound GROUP BY f[20]
)
SELECT 'originations.parquet' AS folder, count(*) AS row_count FROM loans WHERE variants = 1
UNION ALL SELECT 'quarantine/conflicting_loans', coalesce(sum(variants), 0)::BIGINT FROM loans WHERE variants > 1
UNION ALL SELECT 'quarantine/origination_lines', count(*) FROM lines WHERE NOT sound
UNION ALL SELECT 'monthly_performance.parquet', count(loan_sequence_number) FROM performance_file_load
UNION ALL SELECT 'quarantine/performance_lines', count(*) - count(loan_sequence_number) FROM performance_file_load
