-- The defaults under each lateness threshold, with and without loss codes.
-- uses: judged_history
WITH worst AS (
    SELECT max(months_late) AS late, bool_or(loss_code) AS lost, bool_or(bad) AS bad
    FROM judged_history GROUP BY loan_sequence_number
)
SELECT threshold, with_codes, (SELECT count(*) FROM worst) AS loans,
    (SELECT count(*) FROM worst WHERE late >= threshold OR (with_codes AND lost)) AS defaults,
    (SELECT count(*) FROM worst WHERE NOT bad AND (late >= threshold OR (with_codes AND lost))) AS gained,
    (SELECT count(*) FROM worst WHERE bad AND NOT (late >= threshold OR (with_codes AND lost))) AS cleared
FROM (SELECT step::INTEGER AS threshold, unnest([true, false]) AS with_codes FROM range(1, 7) AS steps (step))
