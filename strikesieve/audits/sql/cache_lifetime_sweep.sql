WITH compared AS (
    SELECT age_days, a.ebitda, c.ebitda AS cached
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]::BIGINT[]) AS age_days FROM provider_answers) a
    JOIN provider_answers c ON c.symbol = a.symbol AND c.answered_at <= a.answered_at - to_days(age_days::INT)
    WHERE a.answered AND c.answered
    QUALIFY row_number() OVER (PARTITION BY a.answer_id, age_days ORDER BY c.answered_at DESC, c.answer_id DESC) = 1
)
SELECT age_days, count(*) AS n_compared, count(*) FILTER (ebitda IS DISTINCT FROM cached) AS n_changed,
    count(*) FILTER (((ebitda > 0) IS TRUE) != ((cached > 0) IS TRUE)) AS n_misleading
FROM compared GROUP BY age_days
