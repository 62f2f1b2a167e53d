-- Each symbol's fresh cache row, else the provider's last delivery of the day if that is an answer.
WITH last_delivery AS (
    SELECT * FROM provider_answers WHERE answered_at::DATE = DATE '2025-03-28'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY answered_at DESC, answer_id DESC) = 1
)
SELECT 'cache' AS source, * EXCLUDE (id, fetched_date) FROM one_row_per_symbol WHERE id IN (SELECT id FROM filter_fresh)
UNION ALL BY NAME
SELECT 'feed' AS source, * EXCLUDE (answer_id, answered_at, body, answered) FROM last_delivery
WHERE answered AND symbol NOT IN (SELECT symbol FROM filter_fresh)
