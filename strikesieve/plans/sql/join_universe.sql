SELECT i.* FROM credit_spreads i JOIN screen_universe u ON i.symbol = u.symbol
