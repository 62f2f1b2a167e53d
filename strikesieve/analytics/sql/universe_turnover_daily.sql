WITH members AS (
    SELECT seen_at::DATE AS day, list_distinct(list(u.symbol)) AS symbols
    FROM unusual_volume LEFT JOIN screen_universe u USING (src_pos) GROUP BY 1
), paired AS (
    SELECT *, coalesce(lag(symbols) OVER (ORDER BY day), []) AS earlier FROM members
)
SELECT day, len(symbols) AS n_symbols, len(symbols) - len(list_intersect(symbols, earlier)) AS n_entered,
    len(earlier) - len(list_intersect(symbols, earlier)) AS n_left
FROM paired
