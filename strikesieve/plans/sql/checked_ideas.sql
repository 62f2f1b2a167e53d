-- The raw ideas with the values that publishing converts, and whether one of those is unreadable.
SELECT i.*, t.price AS price_value, t.iv_rank AS rank_value, t.expiry::TIMESTAMP AS expiry_value,
    (i.price_text IS NOT NULL AND t.price IS NULL) OR CASE
        WHEN report = 'credit_spreads' THEN i.iv_rank IS NOT NULL AND t.iv_rank IS NULL
        ELSE i.expiry IS NOT NULL AND t.expiry IS NULL
    END AS is_unreadable
FROM idea_texts i JOIN typed_ideas t USING (report, src_pos)
