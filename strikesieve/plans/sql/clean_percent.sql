SELECT report, src_pos, iv_rank AS raw_value, rank_value AS value,
    iv_rank IS NOT NULL AND rank_value IS NULL AS is_unreadable
FROM checked_ideas
