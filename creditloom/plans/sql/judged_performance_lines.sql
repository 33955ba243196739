-- Every performance line, and whether it shows a default.
-- uses: performance_file_load
SELECT *, months_late >= 3 OR coalesce(zero_balance_code IN ('03', '06', '09'), false) AS bad
FROM performance_file_load
