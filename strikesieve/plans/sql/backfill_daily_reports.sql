SELECT report, i.captured_at::DATE AS day,
    row_number() OVER (PARTITION BY report, i.captured_at::DATE ORDER BY i.src_pos) AS id,
    i.src_pos, i.symbol, price_value AS price
FROM screen_universe u
JOIN unusual_volume v ON v.src_pos = u.src_pos
JOIN checked_ideas i ON i.symbol = u.symbol AND i.captured_at::DATE = v.seen_at::DATE
WHERE NOT is_unreadable
