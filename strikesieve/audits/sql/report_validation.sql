WITH cells AS (
    SELECT report, src_pos, column_name, raw_value FROM idea_texts UNPIVOT (raw_value FOR column_name IN (
        price, stock_price, sell_strike, buy_strike, strike_price, premium, width, prem_width, iv_rank, expiry,
            earnings_date))
)
SELECT c.*, column_name IN ('price', 'stock_price', if(report = 'credit_spreads', 'iv_rank', 'expiry')) AS blocking
FROM cells c JOIN text_values ON text = raw_value
WHERE CASE WHEN column_name = 'expiry' THEN as_date IS NULL
           WHEN column_name = 'earnings_date' THEN as_earnings_date IS NULL
           WHEN column_name IN ('prem_width', 'iv_rank') THEN as_percent IS NULL
           ELSE as_money IS NULL END
