WITH spreads AS (
    SELECT src_pos, symbol, lower(strategy) AS strategy, lower(type) AS type,
        (SELECT as_exact_money FROM text_values WHERE text = s.sell_strike) AS sell,
        (SELECT as_exact_money FROM text_values WHERE text = s.buy_strike) AS buy,
        (SELECT as_exact_money FROM text_values WHERE text = s.width) AS width,
        (SELECT as_exact_money FROM text_values WHERE text = s.premium) AS premium,
        (SELECT as_exact_percent FROM text_values WHERE text = s.prem_width) AS ratio
    FROM credit_spreads s
)
SELECT src_pos, 'width' AS rule, symbol FROM spreads WHERE abs(width - abs(sell - buy)) > 0.005
UNION ALL
SELECT src_pos, 'premium', symbol FROM spreads WHERE width IS NOT NULL AND NOT (premium > 0 AND premium < width)
UNION ALL
SELECT src_pos, 'ratio', symbol FROM spreads WHERE width > 0 AND abs(ratio * width - 100 * premium) > width
UNION ALL
SELECT src_pos, 'direction', symbol FROM spreads
WHERE strategy || type IS NOT NULL AND sell + buy IS NOT NULL
    AND NOT (strategy = 'bullish' AND type = 'put' AND sell > buy OR strategy = 'bearish' AND type = 'call'
        AND sell < buy)
