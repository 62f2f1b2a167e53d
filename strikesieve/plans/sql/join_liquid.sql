SELECT v.* FROM unusual_volume v JOIN liquidity l ON v.symbol = l.symbol
