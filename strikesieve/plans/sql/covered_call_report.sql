SELECT symbol, price_value AS stock_price, expiry_value AS expiry, strike_price, premium, iv_rank, earnings_date, notes,
    'comment' AS comment, ' ' AS on_date, true AS is_active, true AS is_featured, id
FROM published_ideas WHERE report = 'covered_calls'
