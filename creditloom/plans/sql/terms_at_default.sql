-- The version of each defaulted loan that was valid when its first bad row was received, and whether it lasted.
-- uses: origination_versions, judged_history
WITH defaults AS (
    SELECT loan_sequence_number AS loan, min(received_at) AS default_known_at FROM judged_history WHERE bad GROUP BY ALL
), versions AS (
    SELECT *, valid_to IS DISTINCT FROM lead(valid_from) OVER (PARTITION BY loan ORDER BY version) AS ends_withdrawn
    FROM (
        SELECT loan_sequence_number AS loan, version, valid_from, valid_to,
            struct_pack(*COLUMNS(* EXCLUDE (loan_sequence_number, version, valid_from, valid_to))) AS terms
        FROM origination_versions
    )
), at_default AS (
    SELECT defaults.*, version, terms
    FROM defaults LEFT JOIN versions ON versions.loan = defaults.loan
        AND default_known_at >= coalesce(valid_from, '-infinity') AND default_known_at < coalesce(valid_to, 'infinity')
), changed AS (
    SELECT loan FROM at_default JOIN versions USING (loan)
    WHERE default_known_at < coalesce(valid_to, 'infinity')
        AND (ends_withdrawn OR versions.terms IS DISTINCT FROM at_default.terms)
)
SELECT loan AS loan_sequence_number, default_known_at, if(version IS NULL, 'no_version', 'in_force') AS status, version,
    loan IN (SELECT loan FROM changed) AS changed_later, unnest(terms)
FROM at_default
