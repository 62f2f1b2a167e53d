WITH trades AS (
    SELECT i.*, captured_at::DATE AS opened, if(type = 'Call', 1, -1) AS side
    FROM typed_ideas i JOIN point_in_time_screen USING (report, src_pos)
    WHERE type IS NOT NULL AND price > 0 AND strike > 0 AND premium > 0
        AND (report != 'credit_spreads' OR buy_strike > 0) AND expiry > captured_at::DATE
    QUALIFY row_number() OVER (
        PARTITION BY report, i.symbol, type, strike, buy_strike, expiry ORDER BY captured_at, src_pos) = 1
), calendar AS (
    SELECT DISTINCT unnest(['credit_spreads', 'covered_calls', 'short_puts']) AS report, close_date AS day
    FROM daily_closes
), marked AS (
    SELECT *, coalesce((
        SELECT arg_max(close, close_date) FROM closing_prices c
        WHERE c.symbol = t.symbol AND close_date BETWEEN opened AND least(day, expiry)), price) AS settle
    FROM calendar LEFT JOIN trades t USING (report)
), valued AS (
    SELECT report, day, opened <= day AND expiry > day AS is_open, opened <= day AND expiry <= day AS is_settled,
        round(100 * (premium - greatest(side * (settle - strike), 0) + CASE report
            WHEN 'credit_spreads' THEN greatest(side * (settle - buy_strike), 0)
            WHEN 'covered_calls' THEN settle - price
            ELSE 0 END), 2) AS pnl
    FROM marked
), book AS (
    SELECT report, day, count(*) FILTER (is_open) AS n_open, count(*) FILTER (is_settled) AS n_settled,
        round(sum(if(is_open, pnl, 0)), 2) + 0.0 AS open_pnl, round(sum(if(is_settled, pnl, 0)), 2) + 0.0 AS settled_pnl
    FROM valued GROUP BY ALL
)
SELECT *, round(greatest(max(open_pnl + settled_pnl) OVER (PARTITION BY report ORDER BY day), 0)
    - (open_pnl + settled_pnl), 2) AS drawdown
FROM book
