WITH updates AS (
    SELECT * EXCLUDE (answer_id, answered_at, body, answered), answered_at::DATE AS fetched_date
    FROM latest_answers a
    WHERE NOT EXISTS (SELECT 1 FROM ticker_cache c WHERE c.symbol = a.symbol AND c.fetched_date > a.answered_at::DATE)
)
SELECT * FROM updates
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM project_fundamentals WHERE symbol NOT IN (SELECT symbol FROM updates)
