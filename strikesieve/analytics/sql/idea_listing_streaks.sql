WITH ideas AS (
    SELECT report, symbol, captured_at::DATE AS day, max(captured_at::DATE) OVER (PARTITION BY report) AS final_day,
        dense_rank() OVER (PARTITION BY report ORDER BY captured_at::DATE)
            - dense_rank() OVER (PARTITION BY report, symbol ORDER BY captured_at::DATE) AS days_missed
    FROM idea_texts
)
SELECT report, symbol, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days, count(*) AS n_ideas,
    max(day) = max(final_day) AS is_open
FROM ideas WHERE symbol IS NOT NULL GROUP BY report, symbol, days_missed
