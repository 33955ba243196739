-- Each loan's first default or closing, or else its last open month.
-- uses: settled_months
WITH on_book AS (
    SELECT loan_sequence_number, source_quarter,
        CASE WHEN state IN ('late_3', 'lost') THEN 'default'
            WHEN state = 'closed' THEN 'closed' ELSE 'open' END AS outcome,
        reporting_period AS end_period,
        month_no + 1 - try_cast(left(first_payment_period, 4) AS INTEGER) * 12
            - try_cast(right(first_payment_period, 2) AS INTEGER) AS age
    FROM settled_months JOIN originations USING (loan_sequence_number)
    WHERE regexp_full_match(first_payment_period, '[0-9]{4}(0[1-9]|1[012])')
        AND reporting_period >= first_payment_period
)
SELECT * FROM on_book
QUALIFY row_number() OVER (
    PARTITION BY loan_sequence_number ORDER BY outcome = 'open', if(outcome = 'open', -age, age)
) = 1
