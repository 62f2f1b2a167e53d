WITH days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS day_before
    FROM (SELECT DISTINCT captured_at::DATE AS day FROM credit_spreads)
), listings AS (
    SELECT captured_at::DATE AS listed, symbol, type, strike, buy_strike, expiry,
        last(premium ORDER BY captured_at, src_pos) AS premium
    FROM typed_ideas
    WHERE report = 'credit_spreads' AND symbol || type IS NOT NULL AND strike + buy_strike IS NOT NULL
        AND expiry IS NOT NULL
    GROUP BY ALL
)
SELECT day, symbol, type, strike, buy_strike, expiry,
    CASE WHEN o.listed IS NULL THEN 'added' WHEN n.listed IS NULL THEN 'removed' ELSE 'repriced' END AS change,
    o.premium AS old_premium, n.premium AS new_premium
FROM (SELECT day, l.* FROM listings l JOIN days ON listed = day_before) o
FULL JOIN (SELECT day, l.* FROM listings l JOIN days ON listed = day WHERE day_before IS NOT NULL) n
    USING (day, symbol, type, strike, buy_strike, expiry)
WHERE o.listed IS NULL OR n.listed IS NULL OR o.premium IS DISTINCT FROM n.premium
