SELECT report, src_pos, symbol, captured_at,
    CASE lower(i.type) WHEN 'call' THEN 'Call' WHEN 'put' THEN 'Put' END AS type,
    (SELECT as_money FROM text_values WHERE text = i.price_text) AS price,
    (SELECT as_money FROM text_values WHERE text = i.strike_text) AS strike,
    (SELECT as_money FROM text_values WHERE text = i.buy_strike) AS buy_strike,
    (SELECT as_date FROM text_values WHERE text = i.expiry) AS expiry,
    (SELECT as_money FROM text_values WHERE text = i.premium) AS premium,
    (SELECT as_percent FROM text_values WHERE text = i.iv_rank) AS iv_rank,
    (SELECT as_earnings_date FROM text_values WHERE text = i.earnings_date) AS earnings_date
FROM idea_texts i
