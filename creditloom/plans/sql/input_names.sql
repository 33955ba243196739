-- The names of the model inputs, as one list in their order.
-- uses: category_vocabulary
SELECT [
    'credit_score', 'first_time_homebuyer_flag', 'number_of_units', 'dti', 'original_interest_rate',
    'original_loan_term', 'log_rate_prod_term', 'original_upb'
] || coalesce(
    list(
        field || '_' || category
        ORDER BY list_position(['occupancy_status', 'channel', 'loan_purpose'], field), ordinal
    ),
    []
) AS names
FROM category_vocabulary
