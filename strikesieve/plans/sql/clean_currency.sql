SELECT report, src_pos, price_text AS raw_value, price_value AS value,
    price_text IS NOT NULL AND price_value IS NULL AS is_unreadable
FROM checked_ideas
