SELECT report, i.src_pos, i.symbol, i.price, seen_at, v.price AS seen_price, i.price / v.price AS price_ratio
FROM typed_ideas i
LEFT JOIN (SELECT * FROM unusual_volume WHERE isfinite(price) AND price > 0) v
    ON v.symbol = i.symbol AND seen_at <= captured_at
QUALIFY row_number() OVER (PARTITION BY report, i.src_pos ORDER BY seen_at DESC, v.src_pos DESC) = 1
