SELECT * EXCLUDE (seen_at) FROM filter_profitable WHERE price >= 15 AND NOT isnan(price) AND volume > 1000
