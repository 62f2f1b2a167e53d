SELECT symbol, count(*) AS n_rows, count(DISTINCT (l.liquidity, status, rank, earning_date)) AS n_versions,
    min(l.liquidity) AS tier, max(r.as_percent) AS iv_rank, min(e.as_earnings_date) AS earnings_date
FROM liquidity l LEFT JOIN text_values r ON r.text = rank LEFT JOIN text_values e ON e.text = earning_date
WHERE symbol IS NOT NULL
GROUP BY symbol
