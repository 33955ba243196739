-- Whether each loan defaulted within 12, 24 and 36 months.
-- uses: loan_outcomes
SELECT loan_sequence_number,
    CASE WHEN outcome = 'default' AND age <= 12 THEN 1
        WHEN outcome = 'open' AND age < 12 THEN NULL ELSE 0 END AS label_12,
    CASE WHEN outcome = 'default' AND age <= 24 THEN 1
        WHEN outcome = 'open' AND age < 24 THEN NULL ELSE 0 END AS label_24,
    CASE WHEN outcome = 'default' AND age <= 36 THEN 1
        WHEN outcome = 'open' AND age < 36 THEN NULL ELSE 0 END AS label_36
FROM loan_outcomes
