SELECT symbol, coalesce(k.source, 'none') AS source, k.* EXCLUDE (symbol, source)
FROM (SELECT symbol FROM unusual_volume INTERSECT SELECT symbol FROM liquidity)
LEFT JOIN known_fundamentals k USING (symbol)
WHERE symbol IS NOT NULL
