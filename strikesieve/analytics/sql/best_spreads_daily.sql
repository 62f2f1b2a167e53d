WITH spreads AS (
    SELECT captured_at::DATE AS day, src_pos, symbol,
        CASE lower(s.type) WHEN 'call' THEN 'Call' WHEN 'put' THEN 'Put' END AS type,
        (SELECT as_exact_money FROM text_values WHERE text = s.sell_strike) AS sell,
        (SELECT as_exact_money FROM text_values WHERE text = s.buy_strike) AS buy,
        (SELECT as_exact_money FROM text_values WHERE text = s.premium) AS premium,
        (SELECT as_percent FROM text_values WHERE text = s.prem_width) AS prem_width
    FROM credit_spreads s WHERE symbol IN (SELECT symbol FROM screen_universe)
), per_symbol AS (
    SELECT * FROM spreads WHERE type IS NOT NULL AND prem_width IS NOT NULL AND premium > 0
        AND premium < abs(sell - buy)
    QUALIFY row_number() OVER (PARTITION BY day, type, symbol ORDER BY prem_width DESC, src_pos) = 1
)
SELECT day, type, row_number() OVER (PARTITION BY day, type ORDER BY prem_width DESC, src_pos) AS place,
    src_pos, symbol, prem_width, (100 * premium)::DOUBLE AS max_profit,
    (100 * (abs(sell - buy) - premium))::DOUBLE AS max_loss,
    if(type = 'Call', sell + premium, sell - premium)::DOUBLE AS break_even
FROM per_symbol QUALIFY place <= 10
