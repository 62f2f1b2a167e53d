WITH answers AS (
    SELECT * FROM provider_answers WHERE answered
    QUALIFY answer_id = max(answer_id) OVER (PARTITION BY symbol, answered_at)
), marked AS (
    SELECT *, row_number() OVER own = 1 OR ebitda IS DISTINCT FROM lag(ebitda) OVER own
        OR industry IS DISTINCT FROM lag(industry) OVER own AS starts
    FROM answers WINDOW own AS (PARTITION BY symbol ORDER BY answered_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY answered_at) AS version FROM marked
)
SELECT symbol, version, ebitda, industry, min(answered_at) AS valid_from,
    lead(min(answered_at)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, count(*) AS n_answers
FROM numbered GROUP BY symbol, version, ebitda, industry
