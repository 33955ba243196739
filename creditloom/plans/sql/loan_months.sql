-- One typed row per loan and month.
-- uses: settled_months
SELECT * EXCLUDE (month_no) FROM settled_months
