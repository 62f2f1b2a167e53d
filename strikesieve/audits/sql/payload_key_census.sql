WITH entries AS (
    SELECT symbol, answered_at, unnest(json_keys(body)) AS field, lower(unnest(json_type(body, '$.*'))) AS kind
    FROM provider_answers
)
SELECT field,
    CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN kind = 'varchar' THEN 'string' ELSE kind END
        AS json_type,
    count(*) AS n_answers, count(DISTINCT symbol) AS n_symbols, min(answered_at) AS first_seen,
        max(answered_at) AS last_seen
FROM entries GROUP BY 1, 2
