SELECT * FROM fundamentals_feed
WHERE answered_at::DATE = DATE '2025-03-28'
    AND symbol IN (SELECT symbol FROM resolve_fundamentals WHERE source != 'cache')
