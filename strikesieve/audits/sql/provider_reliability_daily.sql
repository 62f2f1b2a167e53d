WITH answers AS (
    SELECT *, answered_at::DATE AS day,
        (SELECT count(*) FROM fundamentals_feed f WHERE f.answer_id = a.answer_id) AS n_deliveries,
        row_number() OVER (PARTITION BY symbol, day ORDER BY answered_at DESC, answer_id DESC) = 1 AS is_last,
        bool_or(answered) OVER (PARTITION BY symbol, day) AS had_a_good_one
    FROM provider_answers a
)
SELECT day, count(*) AS n_answers, sum(n_deliveries - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (NOT answered) AS n_failed, count(DISTINCT symbol) AS n_symbols,
    count(*) FILTER (is_last AND NOT answered) AS n_unresolved,
    count(*) FILTER (is_last AND NOT answered AND had_a_good_one) AS n_spoiled
FROM answers GROUP BY day
