SELECT seen_at::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (symbol IS NULL) AS n_no_symbol,
    count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS n_bad_price,
    count(*) FILTER (volume IS NULL OR volume <= 0) AS n_bad_volume,
    count(*) FILTER (type IS NULL OR type NOT IN ('Call', 'Put')) AS n_bad_type,
    count(*) FILTER (as_date IS NULL OR as_date < seen_at::DATE) AS n_bad_expiry,
    count(*) - count(DISTINCT (symbol, price, expiry, strike_price, type, volume, multiple, sizzle_type, seen_at))
        AS n_repeats
FROM unusual_volume LEFT JOIN text_values ON text = expiry
GROUP BY 1
