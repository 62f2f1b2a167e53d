SELECT symbol, strategy, type, price_value AS price, sell_strike, buy_strike, expiry, premium, width, prem_width,
    rank_value AS rank, earnings_date, id
FROM published_ideas WHERE report = 'credit_spreads'
