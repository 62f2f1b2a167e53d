SELECT i.* EXCLUDE (src_pos, captured_at) REPLACE (t.as_date::TIMESTAMP AS expiry),
    ' ' AS comment, ' ' AS on_date, true AS is_active, true AS is_featured, row_number() OVER (ORDER BY i.src_pos) AS id
FROM credit_spreads i
LEFT JOIN text_values t ON t.text = i.expiry
JOIN screen_universe u ON i.symbol = u.symbol
WHERE i.expiry IS NULL OR t.as_date IS NOT NULL
