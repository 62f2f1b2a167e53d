SELECT * RENAME (iv_rank AS rank) FROM credit_spreads
