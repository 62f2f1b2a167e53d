WITH settled AS (
    SELECT i.*, v.price AS settle, if(i.type = 'Call', 1, -1) AS side
    FROM typed_ideas i
    JOIN unusual_volume v ON v.symbol = i.symbol AND v.seen_at::DATE BETWEEN i.expiry - 4 AND i.expiry
    WHERE i.type IS NOT NULL AND i.price > 0 AND strike > 0 AND premium > 0
        AND (report != 'credit_spreads' OR buy_strike > 0)
        AND i.expiry > captured_at::DATE AND i.expiry <= DATE '2025-03-28' AND isfinite(v.price) AND v.price > 0
    QUALIFY row_number() OVER (PARTITION BY report, i.src_pos ORDER BY seen_at DESC, v.src_pos DESC) = 1
)
SELECT report, src_pos, symbol, settle, side * (settle - strike) <= 0 AS worthless,
    round(100 * (premium - greatest(side * (settle - strike), 0) + CASE report
        WHEN 'credit_spreads' THEN greatest(side * (settle - buy_strike), 0)
        WHEN 'covered_calls' THEN settle - price
        ELSE 0 END), 2) + 0.0 AS pnl
FROM settled
