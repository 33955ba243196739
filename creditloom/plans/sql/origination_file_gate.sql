-- Each origination file's faults, and whether a strict load accepts it.
-- uses: origination_fields
SELECT file_name, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND len(f) < 29) AS short_lines, count(*) FILTER (malformed) AS malformed_lines,
    min(line_id) FILTER (malformed) AS first_malformed_line_id, NOT bool_or(malformed) AS accepted
FROM origination_fields
GROUP BY file_name
