WITH RECURSIVE passes AS (
    SELECT src_pos, symbol, price, 0::BIGINT AS round_no, false AS is_out
    FROM unusual_volume WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
    UNION ALL
    SELECT * FROM (
        SELECT src_pos, symbol, price, round_no + 1,
            min(price) OVER own < max(price) OVER own
                AND abs(ln(price) - avg(ln(price)) OVER own) > 3.5 * stddev_pop(ln(price)) OVER own AS goes
        FROM passes WHERE NOT is_out WINDOW own AS (PARTITION BY symbol)
    ) QUALIFY bool_or(goes) OVER (PARTITION BY symbol)
)
SELECT * EXCLUDE (is_out) FROM passes WHERE is_out
