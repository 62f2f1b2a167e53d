SELECT v.*, f.ebitda FROM join_liquid v LEFT JOIN resolve_fundamentals f ON v.symbol = f.symbol
