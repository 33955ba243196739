-- Rejections, unseen categories and the mean credit score of the new loans of each sliding week.
-- uses: judged_loans, encode_new_loans
SELECT make_timestamp(epoch_us(received_at))::DATE - days_before::INTEGER AS week_start, count(*) AS loans,
    count(*) FILTER (NOT valid) AS invalid_loans, count(*) FILTER (unseen_values > 0) AS unseen_loans,
    avg(credit_score) FILTER (valid) AS mean_credit_score
FROM (SELECT *, unnest(range(7)) AS days_before FROM judged_loans WHERE origin = 'feed')
LEFT JOIN (SELECT loan_sequence_number, unseen_values FROM encode_new_loans) USING (loan_sequence_number)
GROUP BY week_start
