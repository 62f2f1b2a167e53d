SELECT symbol, expiry, strike, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS n_listings,
    last(price ORDER BY captured_at, src_pos) AS stock_price,
    last(premium ORDER BY captured_at, src_pos) AS premium,
    expiry >= DATE '2025-03-28' AS is_active
FROM typed_ideas
WHERE report = 'short_puts' AND expiry IS NOT NULL AND strike IS NOT NULL
    AND symbol IN (SELECT symbol FROM screen_universe)
GROUP BY symbol, expiry, strike
