-- Whether a user had a high value or an error on a day.
SELECT *, (ever_high OR ever_error)::INTEGER AS label
FROM (
    SELECT user_id, ts::DATE AS event_day, count(*) FILTER (value >= 200 AND NOT isnan(value)) > 0 AS ever_high,
        count(*) FILTER (event_type = 'error') > 0 AS ever_error
    FROM events GROUP BY ALL
)
