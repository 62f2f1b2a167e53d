WITH explained AS (
    SELECT report, src_pos, symbol, CASE
        WHEN is_unreadable THEN 'unreadable'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN NOT EXISTS (SELECT 1 FROM unusual_volume v WHERE v.symbol = i.symbol) THEN 'no_volume'
        WHEN NOT EXISTS (SELECT 1 FROM liquidity l WHERE l.symbol = i.symbol) THEN 'not_liquid'
        WHEN ebitda IS NULL THEN 'no_ebitda'
        WHEN ebitda <= 0 THEN 'unprofitable'
        WHEN NOT EXISTS (SELECT 1 FROM filter_price_volume v WHERE v.symbol = i.symbol) THEN 'below_limits'
        ELSE 'published' END AS outcome
    FROM checked_ideas i LEFT JOIN resolve_fundamentals USING (symbol)
)
SELECT *, (SELECT count(*) FROM published_ideas p WHERE p.report = e.report AND p.src_pos = e.src_pos) AS copies
FROM explained e
