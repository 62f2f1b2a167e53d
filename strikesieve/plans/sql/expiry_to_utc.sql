SELECT report, src_pos, expiry AS raw_value, expiry_value AS value,
    expiry IS NOT NULL AND expiry_value IS NULL AS is_unreadable
FROM checked_ideas
