WITH sorted_out AS (
    SELECT *, symbol IS NOT NULL AND src_pos = min(src_pos) OVER (
        PARTITION BY symbol, price, expiry, strike_price, type, volume, multiple, sizzle_type, seen_at) AS is_stored
    FROM unusual_volume
)
SELECT seen_at::DATE AS day,
    count(*) FILTER (is_stored) AS n_stored,
    count(DISTINCT symbol) FILTER (is_stored) AS n_symbols,
    min(src_pos) FILTER (is_stored) AS first_pos,
    max(src_pos) FILTER (is_stored) AS last_pos,
    count(*) FILTER (symbol IS NULL) AS n_quarantined,
    count(symbol) FILTER (NOT is_stored) AS n_repeats
FROM sorted_out GROUP BY 1
