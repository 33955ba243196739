-- The volume, lateness and quality of each day's deliveries.
-- uses: judged_history
SELECT received_utc::DATE AS received_day, count(*) AS row_count, count(*) - count(month_no) AS odd_period_rows,
    count(*) FILTER (year(received_utc) * 12 + month(received_utc) - month_no >= 2) AS late_rows,
    count(*) - count(parsed_status) AS unparsed_status_rows, count(*) FILTER (bad) AS bad_rows
FROM judged_history
GROUP BY received_day
