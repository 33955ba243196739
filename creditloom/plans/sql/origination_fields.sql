-- Every origination line, split into the array f (counted from 1), and whether it is blank or malformed.
SELECT *,
    NOT blank AND NOT (
        coalesce(list_bool_and(list_transform(
            [f[1], f[7], f[10], f[11], f[22]],
            lambda x: coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL, false)
        )), false)
        AND (f[13] IS NULL OR (regexp_full_match(f[13], '[+-]?[0-9]*\.?[0-9]*') AND regexp_matches(f[13], '[0-9]')))
    ) AS malformed
FROM (
    SELECT *, replace(line, ' ', '') = '' AS blank,
        list_transform(string_split(line, '|'), lambda x: nullif(x, '')) AS f
    FROM origination_lines
)
