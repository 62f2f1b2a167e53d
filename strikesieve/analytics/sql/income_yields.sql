WITH yields AS (
    SELECT report, src_pos, symbol, captured_at::DATE AS day, expiry - captured_at::DATE AS days_left,
        premium / if(report = 'covered_calls', price, strike) * 365 / days_left AS annual_yield
    FROM typed_ideas
    WHERE report != 'credit_spreads' AND price > 0 AND strike > 0 AND premium > 0 AND expiry > captured_at::DATE
        AND symbol IN (SELECT symbol FROM screen_universe)
)
SELECT * EXCLUDE (day), median(annual_yield) OVER (PARTITION BY report, day) AS day_median FROM yields
