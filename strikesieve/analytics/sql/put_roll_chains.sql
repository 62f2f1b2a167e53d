WITH RECURSIVE trades AS (
    SELECT * FROM typed_ideas
    WHERE report = 'short_puts' AND symbol IS NOT NULL AND strike > 0 AND premium > 0 AND expiry > captured_at::DATE
    QUALIFY row_number() OVER (PARTITION BY symbol, expiry, strike ORDER BY captured_at, src_pos) = 1
), linked AS (
    SELECT t.src_pos, t.symbol, t.premium, first(n.src_pos ORDER BY n.captured_at, n.src_pos) AS next_pos
    FROM trades t LEFT JOIN trades n ON n.symbol = t.symbol AND n.captured_at::DATE BETWEEN t.expiry AND t.expiry + 4
    GROUP BY ALL
), walks AS (
    SELECT src_pos, symbol, next_pos, src_pos AS last_pos, 0::BIGINT AS n_rolls, premium AS total_premium,
        next_pos AS ahead
    FROM linked
    UNION ALL
    SELECT w.src_pos, w.symbol, w.next_pos, n.src_pos, n_rolls + 1, total_premium + n.premium, n.next_pos
    FROM walks w JOIN linked n ON n.src_pos = w.ahead
)
SELECT * EXCLUDE (ahead) FROM walks WHERE ahead IS NULL
