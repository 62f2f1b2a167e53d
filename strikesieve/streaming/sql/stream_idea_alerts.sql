SELECT i.src_pos AS idea_pos, v.src_pos AS sighting_pos, i.symbol, seen_at, volume
FROM short_puts i
JOIN filter_price_volume v ON v.symbol = i.symbol AND seen_at BETWEEN captured_at AND captured_at + INTERVAL 1 HOUR
WHERE lower(type) = 'put'
