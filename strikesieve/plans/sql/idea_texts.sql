-- The three raw reports in one table.
SELECT 'credit_spreads' AS report, *, price AS price_text, sell_strike AS strike_text FROM credit_spreads
UNION ALL BY NAME
SELECT 'covered_calls' AS report, *, 'Call' AS type, stock_price AS price_text, strike_price AS strike_text
FROM covered_calls
UNION ALL BY NAME
SELECT 'short_puts' AS report, *, 'Put' AS type, stock_price AS price_text, strike_price AS strike_text
FROM short_puts
